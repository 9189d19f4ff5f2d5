"""Delivery under a data sharing agreement, with a per-person register of disclosed values."""

import json
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import AgreementError
from samplekit.functions.sql import literal, named_columns, explode_records
from samplekit.plans.handoff import (
    DELIVERED_COLUMNS,
    FIELD_PURPOSES,
    PLACEHOLDER_SALT,
    deliver_waves,
)
from samplekit.runs import Run, job
from samplekit.sources.outbox import Layout
from samplekit.sources.warehouse import UNNUMBERED_WAVE, Warehouse


@dataclass(frozen=True)
class SharedField:
    """An approved field with its internal name, provider-side name, definition and legal basis."""

    name: str
    provider_name: str = ""
    definition: str = ""
    legal_basis: str = ""


@dataclass(frozen=True)
class Agreement:
    """A data sharing agreement: approved fields in the provider's order, matching key and delimiter."""

    fields: tuple[SharedField, ...]
    matching_key: str = ""
    delimiter: str = ","

    @classmethod
    def load(cls, path: str) -> "Agreement":
        """Load an agreement from a JSON file of its attributes, with ``fields`` as a list of objects."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            tuple(SharedField(**field) for field in config.pop("fields", ())), **config
        )

    def check(self) -> None:
        """Raise ``AgreementError`` if the agreement is incomplete or has disallowed or duplicate fields."""
        errors = []
        if self.matching_key not in [field.name for field in self.fields]:
            errors.append("no approved field is the matching key")
        for field in self.fields:
            if field.name not in DELIVERED_COLUMNS:
                errors.append(f"{field.name} may not be shared")
            blank_attrs = (
                attr
                for attr, value in asdict(field).items()
                if not (value or "").strip()
            )
            errors.extend(
                f"{field.name} has no {attr.replace('_', ' ')}" for attr in blank_attrs
            )
        for names in (self.layout.columns, self.layout.names):
            if len(set(names)) < len(names):
                errors.append(f"a name comes twice in {list(names)}")
        if errors:
            raise AgreementError("; ".join(errors))

    @property
    def layout(self) -> Layout:
        """The layout of the delivered files."""
        headers = {field.name: field.provider_name for field in self.fields}
        return Layout(
            [field.name for field in self.fields], headers, delimiter=self.delimiter
        )


def _approved_field(name: str, provider_name: str, legal_basis: str) -> SharedField:
    return SharedField(name, provider_name, FIELD_PURPOSES[name], legal_basis)


PILOT_AGREEMENT = Agreement(
    fields=(
        _approved_field("nik", "NATIONAL_ID", "consent"),
        _approved_field("hash_msisdn", "LINE_REF", "consent"),
        _approved_field("kabupaten", "DISTRICT", "legitimate_interest"),
        _approved_field("age_bin", "AGE_GROUP", "legitimate_interest"),
    ),
    matching_key="nik",
    delimiter=";",
)


@job
def disclosure_register(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    new_wave: int = UNNUMBERED_WAVE,
    agreement: Agreement | None = None,
    salt: str = PLACEHOLDER_SALT,
    output_dir: str | None = None,
) -> DataFrame:
    """Deliver only an agreement's approved fields and record each value disclosed about each person.

    ``agreement`` (a JSON file on the command line) defaults to ``PILOT_AGREEMENT``. The files under
    ``delivery`` use its fields, headers and delimiter, and its definitions and legal bases are
    written to ``papers``. The ``register`` is built by reading the delivered files back, so it can
    answer a data subject access request with what was actually disclosed.
    """
    agreement = agreement or PILOT_AGREEMENT
    agreement.check()
    run = Run(spark, "disclosure_register", output_dir)
    sample = Warehouse(spark, data_dir).sample(sample_path, new_wave)
    delivered = deliver_waves(run, sample, salt, agreement.layout)
    run.folder.create_json(f"papers/{run.run_id}.json", asdict(agreement))

    exploded_fields = explode_records(
        {
            "field_name": literal(field.name),
            "shared_value": field.name,
            "provider_name": literal(field.provider_name),
            "legal_basis": literal(field.legal_basis),
        }
        for field in agreement.fields
    )
    disclosures = delivered.select(agreement.matching_key, exploded_fields, "wave")
    aggs = named_columns(
        first_wave="min(wave)", last_wave="max(wave)", n_rows="count(*)"
    )
    register = (
        disclosures.filter("shared_value IS NOT NULL")
        .groupBy(*disclosures.columns[:-1])
        .agg(*aggs)
    )
    return run.publish("register", register)
