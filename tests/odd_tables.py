"""Small source tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the phone numbers, national IDs and incomes. Values come from
short lists so that they collide often. Keys are skewed: one MSISDN and one NIK each account for
about a third of the rows.
"""

import hashlib
from datetime import date, datetime, timedelta, timezone
from random import Random

N_LINES = 400
SKEWED_MSISDN = "628570000000777"
SKEWED_NIK = "9999990101909991"

MONTHS = [date(2026, 1, 1), date(2026, 3, 1), date(2026, 4, 1)]
DAYS = [
    date(2026, 1, 31),
    date(2026, 2, 28),
    date(2026, 3, 1),
    date(2026, 3, 2),
    date(2026, 4, 1),
]
AGE_BINS = ["<18", "18-24", "25-34", "35-44", "45-54", "55+"]
TIERS = ["Upper High", "Lower High", "Upper Med", "Lower Med", "Low"]

# The last two sort one way by code point and the other way in UTF-16.
PROVINCES = ["North"] * 5 + ["north", 'Île, "Old"', "～", "\U0001f334"]
DISTRICTS = ["Port", "Hill", "*", " Bay ", "two\r\nlines", "back\\slash"]
NULL_LIKE_VALUES = [None, "", " ", "(null)"]
INVALID_MSISDNS = [
    None,
    "",
    "628",
    "08141234567",
    "+628141234567",
    "628141234567 ",
    "629991234567",
]
INVALID_NIKS = [
    None,
    "",
    " ",
    "123",
    "0000000000000000",
    "1234563201900001",
    "1234564001900001",
    "1234567201900001",
    "1234560113900001",
    "1234560101900001\n",
    "123456010190000\n",
    " 1234560101900001",
    "１２３４５６０１０１９０００01",
]


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        prefixes = ["62814", "62857", "62895", "62899"]
        self.lines = [f"{self.pick(prefixes)}{n:08d}" for n in range(N_LINES)] + [
            SKEWED_MSISDN
        ]
        birth_dates = [
            "010190",
            "410125",
            "311226",
            "711200",
            "290200",
            "690299",
            "310280",
            "010308",
        ]
        self.people = [
            f"0{n % 7}1234{self.pick(birth_dates)}{n:04d}" for n in range(N_LINES * 2)
        ]
        self.holder = {
            msisdn: self.mostly(self.people, [SKEWED_NIK], 0.3) for msisdn in self.lines
        }

    def pick(self, values):
        return self.random.choice(values)

    def mostly(self, typical_values, edge_cases, edge_case_rate=0.1):
        return self.pick(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 8) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def listed(self, values):
        items = [
            self.mostly(values, NULL_LIKE_VALUES, 0.06)
            for _ in range(self.pick([1, 1, 2, 3]))
        ]
        return self.mostly([items], [None, [], [None], ["Others"]], 0.06)

    def identity(self, brand_prefixes):
        msisdns = [msisdn for msisdn in self.lines if msisdn[:5] in brand_prefixes]
        rows = []
        for msisdn in msisdns * 3 + self.random.sample(self.lines, 20):
            nik = self.mostly(
                [self.holder[msisdn]], INVALID_NIKS + self.people[:30], 0.2
            )
            rows.append(
                (self.pick(DAYS), self.mostly([msisdn], INVALID_MSISDNS, 0.05), nik)
            )
        return self.with_copies(rows)

    def profile(self):
        ages = [17, 18, 24, 25, 26, 34, 35, 36, 44, 45, 54, 55]
        return self.with_copies(
            [
                (
                    self.mostly([msisdn], INVALID_MSISDNS[1:], 0.02),
                    self.listed(DISTRICTS),
                    self.listed(PROVINCES),
                    self.listed(["Gamer"] * 4 + ["Saver", "Others"]),
                    self.mostly(ages, [None, -1, 0, 999]),
                    self.mostly(
                        [*TIERS, None, None], ["upper high", "Low ", "", " "], 0.06
                    ),
                    self.mostly(
                        [f"cell{n:02d}xy" for n in range(24)], [None, "", " ", "cel"]
                    ),
                    self.pick(MONTHS),
                )
                for msisdn in self.lines * 3
            ]
        )

    def classes(self):
        return self.with_copies(
            [
                (
                    self.mostly([msisdn], INVALID_MSISDNS, 0.03),
                    self.mostly("AABCE", [None, None, "c", "B ", ""]),
                    self.mostly(MONTHS, [date(2026, 2, 1)]),
                )
                for msisdn in self.lines * 3
            ]
        )

    def tiers(self):
        geohashes = [f"cell{n:02d}" for n in range(22)] + [
            "cell00",
            "cell01",
            "cel",
            None,
            None,
        ]
        return self.with_copies(
            [(geohash, self.mostly(TIERS, [None, ""])) for geohash in geohashes]
        )

    def accounts(self):
        edge_dates = [
            date(2025, 10, 3),
            date(2025, 10, 4),
            date(2026, 5, 1),
            date(1970, 1, 1),
            None,
        ]
        return [
            (
                msisdn,
                self.mostly(
                    [date(2015 + n, 1 + n, 1) for n in range(10)], edge_dates, 0.25
                ),
                self.mostly(["active"], ["ACTIVE", "churned", None]),
                self.mostly(["prepaid", "postpaid"], [None]),
                self.mostly(
                    ["basic", "entry", "mid", "high", "flagship"], [None, "Mid"]
                ),
                self.mostly([False], [True, None]),
            )
            for msisdn in self.lines[20:]
        ]

    def events(self):
        boundaries = [
            _utc(2025, 1, 1),
            _utc(2025, 4, 1),
            _utc(2026, 1, 1),
            _utc(2026, 4, 1),
        ]
        hour_offsets = [0, 0, 1, 23, 24, 48, 72, 144, -72, 800]
        microsecond = timedelta(microseconds=1)
        event_types = [
            "data",
            "voice",
            "bundle",
            "topup",
            "topup",
            "roaming",
            "roaming",
        ]
        rows = []
        for event_id in [-(2**63), 2**63 - 1, *range(-100, 16 * N_LINES)]:
            event_ts = self.pick(boundaries) + timedelta(hours=self.pick(hour_offsets))
            event_ts += self.pick([-1, 0, 1]) * microsecond
            delay = (
                timedelta(hours=self.pick([-1, 0, 1, 48, 700]))
                + self.pick([0, 1]) * microsecond
            )
            rows.append(
                (
                    event_id,
                    self.mostly(self.lines[:-30], [SKEWED_MSISDN] * 10 + [None], 0.35),
                    self.mostly([event_ts], [None], 0.03),
                    event_ts + delay,
                    self.mostly(event_types, [None, "DATA", "Topup", ""]),
                    self.mostly(
                        [1, 5000, 9999, 10000, 50000],
                        [None, 0, -20000, 9999999999],
                        0.15,
                    ),
                    self.mostly([None, 10, 5000], [-7]),
                    self.mostly([None, 1, 3, 5], [-2]),
                    self.mostly(["XA", "XB", "xa"], [None, ""], 0.3),
                    self.mostly([None], ["a note"]),
                )
            )
        return self.with_copies(rows)

    def sample(self):
        rows = []
        for msisdn in self.random.choices(self.lines[:300], k=N_LINES):
            wave = self.pick([1, 2, 4])
            rows.append(
                (
                    self.mostly([msisdn], INVALID_MSISDNS[1:], 0.02),
                    self.mostly(
                        [self.holder[msisdn]], INVALID_NIKS + self.people[:10], 0.2
                    ),
                    self.mostly(
                        ["brand_a" if msisdn < "62895" else "brand_b"], ["other"], 0.02
                    ),
                    self.mostly(DISTRICTS[:1] * 8 + DISTRICTS, NULL_LIKE_VALUES),
                    self.mostly(PROVINCES, NULL_LIKE_VALUES, 0.06),
                    self.mostly(
                        ["Gamer", "Gamer", "Saver"], ["Others", *NULL_LIKE_VALUES], 0.06
                    ),
                    self.mostly(AGE_BINS[:4], [None], 0.05),
                    self.mostly(TIERS, ["Low ", *NULL_LIKE_VALUES], 0.06),
                    self.mostly(["High", "Med", "Low"], [None], 0.05),
                    self.mostly("AABCE", NULL_LIKE_VALUES),
                    wave,
                    date(2026, wave, self.pick([1, 2])),
                )
            )
        null_nik_row = (
            self.lines[0],
            None,
            "brand_a",
            *[None] * 7,
            3,
            date(2026, 3, 1),
        )
        return self.with_copies([*rows, null_nik_row])

    def arrival(self):
        return self.pick(
            [_utc(2026, 2, 1), _utc(2026, 3, 31, 23, 59), _utc(2026, 4, 1)]
        )

    def returns(self):
        niks = [nik for nik in self.holder.values() if nik != SKEWED_NIK]
        rows = [
            (
                return_id,
                self.mostly(niks, INVALID_NIKS),
                self.mostly([2024, 2025, 2025, 2025], [None, 0]),
                self.mostly(
                    ["matched"], ["not_found", "withdrawn", "MATCHED", None], 0.4
                ),
                self.mostly(
                    [n * 5_000_000 for n in range(1, 40)], [None, 0, -5, 10**12]
                ),
                self.arrival(),
            )
            for return_id in range(1, 2 * N_LINES)
        ]
        return self.with_copies(
            [(0, SKEWED_NIK, 2025, "matched", 70_000_000, self.arrival()), *rows]
        )

    def provider_lines(self):
        rows = []
        for line_id in range(N_LINES):
            msisdn = self.mostly(self.lines, [SKEWED_MSISDN], 0.3)
            digest = hashlib.sha256(f"{msisdn}||pilot-salt".encode()).hexdigest()
            fields = [
                self.mostly(
                    [digest, digest.upper(), f" {digest} ", "f" * 64], [digest[1:], ""]
                ),
                self.mostly(
                    [self.holder[msisdn]],
                    [*self.people[:9], "1.2E+15", *INVALID_NIKS[1:]],
                    0.2,
                ),
                self.mostly(
                    ["2025", "2024", " 2025", "0000"], ["FY25", "", "2025\t", "20255"]
                ),
                self.mostly(
                    ["1000", "007", "", "0", "9" * 15], ["1.000", "-5", "9" * 16, "N/A"]
                ),
                self.mostly(["", 'said "late', "a\nb"], ["a|b"]),
            ]
            non_data_lines = [
                "",
                "  ",
                "|",
                "\r",
                "hash_msisdn|nik",
                " hash_msisdn ",
                "END|3",
            ]
            text = self.mostly(["|".join(fields)], non_data_lines) + self.mostly(
                [""], ["\r"], 0.3
            )
            received_at = self.arrival()
            rows.append(
                (line_id, f"file {received_at:%m}/{line_id % 2}.txt", received_at, text)
            )
        return rows

    def targets(self):
        return [
            (
                age_bin,
                ses,
                self.pick([0, -1, 1, 1, 5, 40]),
                self.pick([None, 0, 30, 80]),
            )
            for age_bin in [*AGE_BINS, "65+"]
            for ses in "ABCE"
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "identity_a": generator.identity(["62814", "62857"]),
        "identity_b": generator.identity(["62895", "62899"]),
        "subscriber_profile": generator.profile(),
        "subscriber_ses": generator.classes(),
        "geohash_tier": generator.tiers(),
        "subscriber_accounts": generator.accounts(),
        "usage_events": generator.events(),
        "stored_sample": generator.sample(),
        "provider_returns": generator.returns(),
        "provider_lines": generator.provider_lines(),
        "quota_targets": generator.targets(),
    }
