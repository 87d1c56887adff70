"""Value set membership checks by code and code system."""

from collections import defaultdict
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame

from wardhouse.functions.sql import flag, in_list, quoted
from wardhouse.operators.skew import skew_aware_join
from wardhouse.sources.tables import Tables
from wardhouse.staging import Model

# OIDs of the value sets that the measures and reports use.
DIABETES = "2.16.840.1.113883.3.464.1003.103.12.1001"
HBA1C = "2.16.840.1.113883.3.464.1003.198.12.1013"
ED_VISIT = "2.16.840.1.113883.3.464.1003.101.12.1010"
GLUCOSE_LOWERING_DRUGS = "2.999.7.1"
COMMON_VALUE_SETS = (DIABETES, HBA1C, ED_VISIT, GLUCOSE_LOWERING_DRUGS)

TERMINOLOGY_TABLES = ("ref_value_sets", "ref_code_system_map")
MAX_INLINE_CODES = 10_000


class Terminology:
    """A value set release and its crosswalk from FHIR system URIs to code system OIDs.

    Value sets with at most `max_inline_codes` codes are inlined as a predicate, which is pushed down
    to the scan and avoids a shuffle regardless of skew. Larger sets use a join with hot keys salted.
    """

    def __init__(
        self,
        value_sets: DataFrame,
        crosswalk: DataFrame,
        max_inline_codes: int = MAX_INLINE_CODES,
    ):
        self.value_sets = value_sets
        self.crosswalk = crosswalk
        self._max_inline_codes = max_inline_codes
        self._inline: dict[str, dict[str, set[str]] | None] = {}

    @classmethod
    def of(cls, tables: Tables) -> Self:
        """Read the loaded release. Raise LookupError if there is none, as every measure would silently be empty."""
        if not all(map(tables.parts, TERMINOLOGY_TABLES)):
            raise LookupError("no terminology release has been loaded")
        return cls(*map(tables.read, TERMINOLOGY_TABLES))

    def members(self) -> DataFrame:
        """Return distinct (value_set_oid, code_system, code) rows, with code_system as a FHIR URI."""
        code_systems_df = self.crosswalk.selectExpr(
            "vsac_oid AS code_system_oid", "fhir_uri AS code_system"
        )
        joined_df = self.value_sets.join(code_systems_df, "code_system_oid")
        return (
            joined_df.select("value_set_oid", "code_system", "code").dropna().distinct()
        )

    def flag(
        self, df: DataFrame, flag_col: str, oid: str, code_col: str, system_col: str
    ) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether each row's code and system are in the value set."""
        if predicate := self._predicate(oid, code_col, system_col):
            return df.selectExpr("*", f"{flag(predicate)} AS {flag_col}")
        members_df = self._members_as(oid, code_col, system_col).selectExpr(
            "*", f"true AS {flag_col}"
        )
        return skew_aware_join(df, members_df, [code_col, system_col]).selectExpr(
            *df.columns, f"{flag(flag_col)} AS {flag_col}"
        )

    def keep(
        self, df: DataFrame, oid: str, code_col: str, system_col: str
    ) -> DataFrame:
        """Filter to rows whose code and system are in the value set."""
        if predicate := self._predicate(oid, code_col, system_col):
            return df.where(predicate)
        return skew_aware_join(
            df,
            self._members_as(oid, code_col, system_col),
            [code_col, system_col],
            "left_semi",
        )

    def narrow(self, model: Model) -> Model:
        """Push a model's `coded_in` value set down to the parsing pass, if the set is small enough to inline."""
        codes_by_system = self._inlined(model.value_set) if model.value_set else None
        return (
            model
            if codes_by_system is None
            else model.coded_as(set().union(*codes_by_system.values()))
        )

    def prefetch(self, oids: Iterable[str]) -> None:
        """Cache the codes of value sets small enough to inline, batching lookups into one job where possible."""
        uncached_oids = set(oids) - set(self._inline)
        if not uncached_oids:
            return
        rows = (
            self.members()
            .where(in_list("value_set_oid", sorted(uncached_oids)))
            .head(self._max_inline_codes + 1)
        )
        if len(rows) <= self._max_inline_codes:
            codes_by_oid = {oid: defaultdict(set) for oid in uncached_oids}
            for oid, system, code in rows:
                codes_by_oid[oid][system].add(code)
            self._inline.update(codes_by_oid)
        elif len(uncached_oids) == 1:
            self._inline[uncached_oids.pop()] = None
        else:
            for oid in uncached_oids:
                self.prefetch([oid])

    def _inlined(self, oid: str) -> dict[str, set[str]] | None:
        """Return the value set's codes grouped by code system, or None if it exceeds the inline limit."""
        self.prefetch([oid, *COMMON_VALUE_SETS])
        return self._inline[oid]

    def _predicate(self, oid: str, code_col: str, system_col: str) -> str | None:
        if (codes_by_system := self._inlined(oid)) is None:
            return None
        clauses = [
            f"{system_col} = {quoted(uri)} AND {in_list(code_col, sorted(codes))}"
            for uri, codes in codes_by_system.items()
        ]
        return " OR ".join(sorted(clauses)) or "false"

    def _members_as(self, oid: str, code_col: str, system_col: str) -> DataFrame:
        members_df = self.members().where(f"value_set_oid = {quoted(oid)}")
        return members_df.selectExpr(
            f"code AS {code_col}", f"code_system AS {system_col}"
        )
