"""Fuzzy name matching and entity resolution for suppliers."""

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import digits
from ledgerloom.functions.money import OUTFLOW, total
from ledgerloom.functions.parsing import parse_id
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import is_present, normalize_name, present_or_null
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import with_group_totals
from ledgerloom.storage.scratch import stage


def find_similar_names(ledger: DataFrame, min_length: int = 8) -> DataFrame:
    """Return all pairs of normalized supplier names with a Levenshtein distance of 1.

    The blocking keys are patterns built by replacing a character with a wildcard or inserting one.
    Two names share a pattern if and only if they are one edit apart, so there are no false
    positives. With an alphabet of 36 letters and digits, at most 37 names share a pattern.
    """
    raw_name_counts = (
        ledger.filter(is_present("fornecedor")).groupBy("fornecedor").count()
    )
    names = stage(
        raw_name_counts.selectExpr(f"{normalize_name('fornecedor')} AS name", "count")
        .filter(f"length(name) >= {min_length}")
        .groupBy("name")
        .agg(*exprs("sum(count) AS entries"))
        .selectExpr("monotonically_increasing_id() AS id", "name", "entries")
    )
    # Even slots are insertions and odd slots are substitutions. Only a hash and an id are shuffled.
    patterns = names.selectExpr(
        "id", "binary(name) AS name", "explode(sequence(0, 2 * length(name))) AS slot"
    ).selectExpr(
        "id",
        "xxhash64(substring(name, 1, shiftright(slot, 1)), "
        "substring(name, shiftright(slot + 3, 1))) AS pattern",
    )
    preceding_window = "PARTITION BY pattern ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    pairs = (
        patterns.selectExpr(
            "id AS id_a", f"collect_list(id) OVER ({preceding_window}) AS earlier"
        )
        .selectExpr("id_a", "explode(earlier) AS id_b")
        .distinct()
    )
    for side in ("a", "b"):
        name_lookup = names.selectExpr(
            f"id AS id_{side}", f"struct(name, entries) AS {side}"
        )
        pairs = pairs.join(name_lookup, f"id_{side}")
    # The distance check only guards against hash collisions between patterns.
    return pairs.filter("levenshtein(a.name, b.name, 1) = 1").selectExpr(
        "least(a, b).name AS name_a",
        "greatest(a, b).name AS name_b",
        "least(a, b).entries AS entries_a",
        "greatest(a, b).entries AS entries_b",
    )


def resolve_supplier_identities(entries: DataFrame) -> DataFrame:
    """Group supplier ids transitively linked by tax number or normalized name, and sum their outflow.

    Ids that share a match key are linked to the smallest such id instead of pairwise, so a supplier
    registered by every institution needs only one edge per id.
    """
    registrations = stage(
        entries.groupBy("id_fornecedor", "cpf_cnpj", "fornecedor")
        .agg(*exprs(f"{OUTFLOW} AS outflow"))
        .selectExpr(
            f"{parse_id('id_fornecedor')} AS id",
            f"{digits('cpf_cnpj')} AS tax_number",
            f"{normalize_name(present_or_null('fornecedor'))} AS name",
            "outflow",
        )
        .filter("id IS NOT NULL")
    )
    # A single repeated digit is a placeholder that clerks enter when the tax number is unknown.
    is_valid_tax_number = (
        r"length(tax_number) IN (11, 14) AND tax_number NOT RLIKE r'\A(.)\1*\z'"
    )
    tax_number_key = f"IF({is_valid_tax_number}, concat('#', tax_number), NULL)"
    match_keys = registrations.selectExpr(
        "id", f"stack(2, {tax_number_key}, nullif(name, '')) AS mark"
    )
    edges = with_group_totals(
        match_keys.dropna().distinct(),
        ["mark"],
        ["min(id) AS least_id"],
        spread_by="id",
    )
    components = connected_components(edges.selectExpr("id AS a", "least_id AS b"))

    suppliers = (
        registrations.groupBy("id")
        .agg(*exprs(f"{total('outflow')} AS outflow"))
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr("id", "outflow", "coalesce(component, id) AS component")
    )
    aggregates = [
        "min(id) AS group_id",
        "count(*) AS group_ids",
        f"{total('outflow')} AS group_outflow",
    ]
    return with_group_totals(
        suppliers, ["component"], aggregates, spread_by="id"
    ).selectExpr(
        "id AS id_fornecedor", "group_id", "group_ids", "outflow", "group_outflow"
    )
