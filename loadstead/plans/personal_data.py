"""Define the personal data (PII) columns and redact them for erased members during loads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted
from loadstead.operators.joins import salted_lookup_join
from loadstead.sources.store import Store
from loadstead.sources.warehouse import Warehouse

# Warehouse erasure log, with one row per erased `member_recid`.
ERASED_TABLE = "erased_members"
MEMBER_ID = "member_recid"


@dataclass(frozen=True)
class PersonalData:
    """A dataset's PII `columns` and the `member_key` column that identifies the member they belong to."""

    member_key: str
    columns: Sequence[str]

    def blanked(
        self, df: DataFrame, erased_df: DataFrame, probe_df: DataFrame | None = None
    ) -> DataFrame:
        """Return all rows with the PII columns of erased members set to null. Null keys never match.

        The member key may be heavily skewed. `probe_df` is passed to `salted_lookup_join` as `probed`.
        """
        flags_df = erased_df.select(
            F.col(MEMBER_ID).alias(self.member_key), F.lit(True).alias("_erased")
        )
        joined_df = salted_lookup_join(df, flags_df, [self.member_key], probed=probe_df)
        redacted_columns = {
            name: F.when(F.col("_erased").isNull(), F.col(name))
            for name in self.columns
        }
        return joined_df.withColumns(redacted_columns).select(*map(quoted, df.columns))

    def allowed_in(
        self, target: Store, df: DataFrame, probe_df: DataFrame | None = None
    ) -> DataFrame:
        """Redact PII for the members in the target's erasure log. Return `df` unchanged if there is no log."""
        if isinstance(target, Warehouse) and target.snapshot().exists(ERASED_TABLE):
            return self.blanked(df, target.read(ERASED_TABLE), probe_df)
        return df


STAFF_DATA = PersonalData(
    MEMBER_ID, ("member_identifier", "first_name", "last_name", "mobile", "last_login")
)
TIMESHEET_DATA = PersonalData("member_id", ("member_name", "notes"))
