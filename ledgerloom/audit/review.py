"""Review backlog metrics: unreviewed, modified and late entries."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import total
from ledgerloom.functions.parsing import parse_date, parse_id
from ledgerloom.functions.sql import exprs


def summarize_review_backlog(
    entries: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Summarize unreviewed, changed-after-review and late entries per institution and bookkeeper."""
    with_review_status = entries.selectExpr(
        "*",
        f"{parse_id('id_pessoa_realizou_lancamento')} AS author_id",
        "upper(trim(conferido)) <=> 'SIM' AS reviewed",
    )
    changed_after_review = (
        f"{parse_date('data_ultima_alteracao')} > {parse_date('data_conferencia')}"
    )
    delay_days = f"datediff({parse_date('data_criacao')}, entry_date)"
    return with_review_status.groupBy("instituicao", "author_id").agg(
        *exprs(
            "count(*) AS entries",
            "count_if(NOT reviewed) AS unreviewed",
            f"{total('IF(reviewed, 0, abs(amount))')} AS unreviewed_amount",
            "min(IF(reviewed, NULL, entry_date)) AS oldest_unreviewed",
            f"count_if(reviewed AND {changed_after_review}) AS changed_after_review",
            f"count_if({delay_days} > {late_after_days}) AS booked_late",
        )
    )
