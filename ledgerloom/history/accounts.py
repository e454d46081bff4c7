"""The SCD Type 2 account dimension: a new version whenever an account's bank or type changes.

All window functions run on one row per account and day, so window partition size is bounded by
the date range rather than the number of entries.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import account_key, extract_account_part
from ledgerloom.functions.sql import exprs, literal
from ledgerloom.functions.text import fill_missing
from ledgerloom.functions.times import descending_time_key
from ledgerloom.history.snapshots import SNAPSHOT_KEYS, cleanse_snapshot_rows
from ledgerloom.ledger import MIN_VALID_FROM
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.operators.selection import first_per_key
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version

ACCOUNT_KEYS = ["instituicao", "account_key"]

_LABELS = "daily_labels"
_VERSIONS = "versions"
_LAST_KEY = "last_account_key"


def _extract_account_observations(rows: DataFrame) -> DataFrame:
    first_lines = rows.groupBy(*SNAPSHOT_KEYS, "conta").agg(
        *exprs("min(line_no) AS line_no")
    )
    return cleanse_snapshot_rows(first_lines, ["conta"]).selectExpr(
        "instituicao",
        f"{account_key()} AS account_key",
        "CAST(exported_at AS DATE) AS seen_on",
        "exported_at",
        "line_no",
        f"{fill_missing('conta')} AS nome_conta",
    )


def _select_daily_labels(observations: DataFrame) -> DataFrame:
    """Select one label per account and day, by latest export and then lowest line number."""
    return first_per_key(
        observations,
        [*ACCOUNT_KEYS, "seen_on"],
        [descending_time_key("exported_at"), "line_no"],
    )


def _build_versions(labels: DataFrame) -> DataFrame:
    account_window = "OVER (PARTITION BY instituicao, account_key ORDER BY seen_on)"
    changes = labels.selectExpr(
        "*", f"lag(nome_conta) {account_window} AS label_before"
    ).filter("label_before IS DISTINCT FROM nome_conta")
    return changes.selectExpr(
        *ACCOUNT_KEYS,
        "nome_conta",
        f"{extract_account_part('nome_conta', 'bank')} AS banco",
        f"IF(label_before IS NULL, {literal(MIN_VALID_FROM)}, seen_on) AS valido_de",
        f"lead(seen_on) {account_window} AS valido_ate",
        f"lead(seen_on) {account_window} IS NULL AS ativo",
        "seen_on",
    )


def _as_dimension(versions: DataFrame) -> DataFrame:
    return versions.selectExpr("sk_conta", "* EXCEPT (sk_conta, seen_on)")


def build_account_history(rows: DataFrame) -> DataFrame:
    """Build all account versions, each valid from `valido_de` until `valido_ate` (exclusive)."""
    versions = _build_versions(
        _select_daily_labels(_extract_account_observations(rows))
    )
    return _as_dimension(number_rows(versions, ["seen_on", *ACCOUNT_KEYS], "sk_conta"))


def scd2_merge(rows: DataFrame, path: str) -> DataFrame:
    """Merge snapshot rows into the account history stored at `path`, and return the history.

    Daily account labels are stored too, so late-arriving exports are applied in chronological
    order. A version keeps its surrogate key if only its start or end date changes.
    """
    store = Version(rows.sparkSession, path)
    history = merge_versions(store, rows)
    store.commit()
    return history


def merge_versions(store: Version, rows: DataFrame) -> DataFrame:
    """Apply the SCD2 merge to `store` without committing. Only the new versions are sorted."""
    labels = store.replace(
        _LABELS,
        _select_daily_labels(
            store.together_with(_LABELS, _extract_account_observations(rows))
        ),
    )
    versions = _build_versions(labels)
    version_keys = ["seen_on", *ACCOUNT_KEYS]
    if _VERSIONS not in store:
        return _as_dimension(
            store.replace(_VERSIONS, number_rows(versions, version_keys, "sk_conta"))
        )

    existing = store.read(_VERSIONS)
    # Keep a high-water mark so that keys of versions removed by a correction are never reused.
    (max_key,) = existing.selectExpr("coalesce(max(sk_conta), 0)").first()
    store.notes[_LAST_KEY] = max(max_key, store.notes.get(_LAST_KEY, 0))
    joined = stage(
        versions.join(_reuse_surrogate_keys(existing, versions), version_keys, "left")
    )
    new_versions = joined.filter("sk_conta IS NULL").select(versions.columns)
    new_with_keys = number_rows(
        new_versions, version_keys, "sk_conta", store.notes[_LAST_KEY]
    )
    merged = new_with_keys.unionByName(joined.filter("sk_conta IS NOT NULL"))
    return _as_dimension(store.replace(_VERSIONS, merged))


def _reuse_surrogate_keys(existing: DataFrame, versions: DataFrame) -> DataFrame:
    """Map each existing surrogate key to the earliest overlapping version with the same label."""
    old_versions = existing.selectExpr(
        *ACCOUNT_KEYS,
        "nome_conta",
        "sk_conta",
        "seen_on AS old_start",
        "valido_ate AS old_end",
    )
    overlapping = old_versions.join(versions, [*ACCOUNT_KEYS, "nome_conta"]).filter(
        "(seen_on >= old_end OR valido_ate <= old_start) IS NOT TRUE"
    )
    earliest_matches = overlapping.groupBy(*ACCOUNT_KEYS, "sk_conta").agg(
        *exprs("min(seen_on) AS seen_on")
    )
    return earliest_matches.groupBy(*ACCOUNT_KEYS, "seen_on").agg(
        *exprs("min(sk_conta) AS sk_conta")
    )


def lookup_as_of(
    entries: DataFrame,
    history: DataFrame,
    date_expr: str = "entry_date",
    spread_by: str = "row_no",
) -> DataFrame:
    """Add `account_key` and the `sk_conta`, `nome_conta` and `banco` valid as of `date_expr`.

    Each account's versions are collected into one array, so the join is many-to-one and can't
    duplicate rows.
    """
    versions = history.groupBy(ACCOUNT_KEYS).agg(
        *exprs(
            "collect_list(struct(valido_de, valido_ate, sk_conta, nome_conta, banco)) AS _all"
        )
    )
    keyed_entries = entries.selectExpr("*", f"{account_key()} AS account_key")
    as_of_condition = f"v.valido_de <= {date_expr} AND (v.valido_ate IS NULL OR {date_expr} < v.valido_ate)"
    return (
        lookup_join(keyed_entries, versions, ACCOUNT_KEYS, spread_by=spread_by)
        .selectExpr(
            "* EXCEPT (_all)", f"get(filter(_all, v -> {as_of_condition}), 0) AS _valid"
        )
        .selectExpr(
            "* EXCEPT (_valid)", "_valid.sk_conta", "_valid.nome_conta", "_valid.banco"
        )
    )
