"""Builders for source rows. All phone numbers, national IDs and incomes are synthetic."""

from datetime import date, datetime, timezone

MARCH = date(2026, 3, 1)


def number(n: int) -> str:
    return f"62814{n:08d}"


def person(n: int) -> str:
    """Return a synthetic NIK (national ID) for a man born on 1 January 1990."""
    return f"012345010190{n:04d}"


def utc_datetime(month: int, day: int, year: int = 2026) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


def profile(
    n, district="Port", province="North", age=36, tier="Low", geohash=None, month=MARCH
):
    return (number(n), [district], [province], ["Gamer"], age, tier, geohash, month)


def make_account(n, activated_on=date(2020, 1, 1), restricted=False):
    return (number(n), activated_on, "active", "prepaid", "mid", restricted)


def make_call_event(event_id, n, event_ts, amount=100):
    return (
        event_id,
        number(n),
        event_ts,
        event_ts,
        "voice",
        amount,
        None,
        None,
        None,
        None,
    )


def sampled(n, wave, nik=None, district="Port", province="North", ses="C"):
    attributes = (district, province, "Gamer", "35-44", "Low", "Low", ses)
    return (
        number(n),
        nik or person(n),
        "brand_a",
        *attributes,
        wave,
        date(2026, 1, wave),
    )


def answer(
    return_id, n, income, received_at=utc_datetime(1, 11), status="matched", year=2025
):
    return (return_id, person(n), year, status, income, received_at)


def make_subscriber_tables(subscriber_ids: range) -> dict[str, list[tuple]]:
    """Build source tables of eligible subscribers in the sampling frame, each with a unique NIK."""
    return {
        "identity_a": [(MARCH, number(n), person(n)) for n in subscriber_ids],
        "subscriber_profile": [profile(n) for n in subscriber_ids],
        "subscriber_ses": [(number(n), "CD"[n % 2], MARCH) for n in subscriber_ids],
        "subscriber_accounts": [make_account(n) for n in subscriber_ids],
        "usage_events": [
            make_call_event(n, n, utc_datetime(3, 15)) for n in subscriber_ids
        ],
    }
