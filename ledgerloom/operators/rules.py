"""Label classification using a manually maintained rules table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import literal, literals, struct_of
from ledgerloom.functions.text import fold_upper
from ledgerloom.ledger import OTHER
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage

# Maximum number of rules compiled into one CASE expression. Larger tables use an equivalent join.
_COMPILED_RULES = 200

_OUTCOME_TYPES = {
    "class_name": "string",
    "eh_eletronico": "boolean",
    "ordem_exibicao": "int",
}


def _outcome_struct(*values: str | bool | int | None) -> str:
    cast_exprs = (
        f"{dtype}({literal(value)})"
        for dtype, value in zip(_OUTCOME_TYPES.values(), values)
    )
    return struct_of(dict(zip(_OUTCOME_TYPES, cast_exprs)))


class RuleSet:
    """Applies any number of rules without duplicating rows. With no rules table, nothing matches."""

    def __init__(self, rules_df: DataFrame | None = None) -> None:
        self._table = rules_df
        self._first = (
            []
            if rules_df is None
            else rules_df.orderBy("rule_id").take(_COMPILED_RULES + 1)
        )

    def classify(
        self, df: DataFrame, text_expr: str, rule_set: str, fallback: str = OTHER
    ) -> DataFrame:
        """Add a `rule` struct with `class_name`, `eh_eletronico` and `ordem_exibicao`.

        A rule in `rule_set` matches if its text occurs in the accent-folded, uppercased
        `text_expr`, and the lowest `rule_id` takes precedence. Unmatched rows get `fallback`,
        false and null.
        """
        labelled_df = df.selectExpr("*", f"{fold_upper(text_expr)} AS _label")
        match_rules = (
            self._by_case if len(self._first) <= _COMPILED_RULES else self._by_join
        )
        rule_expr = (
            f"coalesce(_winner, {_outcome_struct(fallback, False, None)}) AS rule"
        )
        return match_rules(labelled_df, rule_set).selectExpr(
            "* EXCEPT (_label, _winner)", rule_expr
        )

    def _by_case(self, labelled_df: DataFrame, rule_set: str) -> DataFrame:
        cases = " ".join(
            f"WHEN contains(_label, {literal(rule.match_text)}) "
            f"THEN {_outcome_struct(*(rule[name] for name in _OUTCOME_TYPES))}"
            for rule in self._first
            if rule.rule_set == rule_set
        )
        return labelled_df.selectExpr(
            "*", f"{f'CASE {cases} END' if cases else 'NULL'} AS _winner"
        )

    def _by_join(self, labelled_df: DataFrame, rule_set: str) -> DataFrame:
        """Match rules by joining on each distinct label's substrings of every `match_text` length."""
        rules_df = self._table.filter(F.col("rule_set") == rule_set)
        lengths = [
            length
            for (length,) in rules_df.select(F.length("match_text"))
            .distinct()
            .collect()
        ]
        first_rule = F.min_by(F.struct("rule_id", *_OUTCOME_TYPES), "rule_id").alias(
            "lowest"
        )
        labelled_df = stage(labelled_df)
        substrings_df = (
            labelled_df.select("_label")
            .distinct()
            .selectExpr(
                "*", f"explode(CAST(array({literals(lengths)}) AS array<int>)) AS size"
            )
            .filter("size <= length(_label)")
            .selectExpr("*", "explode(sequence(1, length(_label) - size + 1)) AS start")
            .selectExpr("_label", "substring(_label, start, size) AS match_text")
        )
        rule_lookup_df = rules_df.groupBy("match_text").agg(first_rule)
        best_matches_df = (
            lookup_join(
                substrings_df,
                rule_lookup_df,
                ["match_text"],
                spread_by="_label",
                how="inner",
            )
            .groupBy("_label")
            .agg(F.min("lowest").dropFields("rule_id").alias("_winner"))
        )
        return lookup_join(labelled_df, best_matches_df, ["_label"], spread_by="*")
