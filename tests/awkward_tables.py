"""Small input tables in which nearly every value is an edge case.

All data is synthetic, including the names, tax numbers and corrupted text.
Values are sampled from small pools, so ties, duplicates and collisions are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from ledgerloom.ledger import DETAIL_COLUMNS, EXPORT_HEADERS, LEDGER_COLUMNS
from tests.support import create_arrow_table

INSTITUTIONS = [
    "IGREJA A"
] * 4 + "igreja a|MISSÃO D'OESTE-SUL|Junta/ç=1%||nan|😀".split("|")
MISSING_VALUES = [None, "", "nan"]

DATES = (
    "01/01/2025|1/1/2025|2025-01-01|02/01/2025|04/01/2025 10:30|09/01/2025|2025-02-28 23:59:59|"
    " 15/03/2025 |10/04/2025|31/12/2025 23:59|01/01/2026|30/06/2026|01/07/2026|15/10/2026|"
    "15/11/2026|31/12/2026|29/02/2024|04/11/2018 00:30|01/01/1900|31/12/2099|29/02/2025|"
    "31/12/1899|01/01/2100|2025-1-1|01/01/2025 24:00|01/01/2025 10:00:60|01/01/2025\n|"
    "2025-01-01T10:00|05/06/25| |٠١/٠١/٢٠٢٥"
).split("|")
AMOUNTS = (
    "10,00|10,00|10,00|10|-10,00|010,0|10,004|11,00|12,50|9,99|1.234,565|-0,005|0|-0,00|0,004|"
    " 7,5 |50.000,00|12.50|1.23,00|,5|5,|+5|R$ 5,00|1e3|5\n|1234567890123456"
).split("|")
TYPES = ["Entrada", "Saida"] * 2
TYPES += [
    "Saída",
    " SAÍDA ",
    "entrada\N{NO-BREAK SPACE}",
    "Estorno",
    "Entrada…",
    "\tSaida",
]
IDS = "1|01|2|3|4|5|31|32|33|64|70|0|999999999999999999|1234567890123456789|2.0| 3|-4".split(
    "|"
)
NAMES = (
    "Padaria Alfa|PADARIA ALFA.|Padaria Alfas|Padária Alga|Xadaria Alfa|Padaria Aalfa|"
    "Padaria Afla|adaria Alfa|Não Informado|Nao Informado|1|#1|=1| |---|Curta|Curto"
).split("|")
TAX_NUMBERS = "000.000.001-00|00000000100|11111111111|00.000.001/0001-00|123|abc".split(
    "|"
)
CODES = (
    "1.1.01|1.10|1.1|2.3|2.1.01.9|3|4.1.01|4.1.01|4.|4|.1|1..2|NAO_ALOCADO| 1.1".split(
        "|"
    )
)
CENTRES = "Sede|sede|Missões|Obra social|Não Alocado| ".split("|")
ACCOUNTS = (
    "ALFA CC 100-1|BETA CC 100-1|BANCO DE CIMA CP 007.0|ALFA XX 1|Caixa|100-1|ALFA cc 100-1|"
    "ALFA CC 100-1 |ALFA  CC 2| CC 3|A\nB CI 4|ALFA CC 5\n"
).split("|")
TEXTS = [
    "a",
    "a;b",
    'diz "sim"',
    "duas\nlinhas",
    "cr\r\nlf",
    "c:\\x\\",
    "007",
    "nº 1",
    " ",
    "${x}",
]
RAW_ONLY_VALUES = ["N/A", " N/A", "None", "NULL", "nán", "Nóne", "ÑA", "ß", "½"]

VALUE_POOLS = {
    "tipo": TYPES,
    "valor": AMOUNTS,
    "codigo_categoria": CODES,
    "codigo_item": ["1.1", "1.1", "1.1", "1.10", "NAO_ALOCADO", "x"],
    "conta": ACCOUNTS,
    "centro_custo": CENTRES,
    "forma_pagamento": ["PIX", "pix", "Cartão de Débito", "Boleto", "Vale 100%"],
    "fornecedor": NAMES[:1] * 12 + NAMES,
    "pessoa": NAMES,
    "origem": ["Conta a Pagar", "Lancamento Avulso", "Lançamento Avulso", "Outra"],
    "numero_documento": ["1", "1", "1", "01"],
    "id_lancamento": IDS + [str(number) for number in range(100, 160)],
    "numero_lancamento": IDS,
    "sequencial_remessa_boleto": IDS,
    "cpf": TAX_NUMBERS,
    "cpf_cnpj": TAX_NUMBERS,
    "conferido": ["Sim", " SIM ", "sim.", "Nao"],
}

TIMESTAMPS = [
    datetime(2026, 12, 24) + timedelta(days=days, microseconds=micros)
    for days in (-400, -177, -176, -16, -8, 0, 0.5, 8, 9)
    for micros in (0, 1)
]


def _generate_cells(rng, columns, extra_values=()):
    def generate_cell(column):
        if rng.random() < 0.12:
            return rng.choice(MISSING_VALUES + list(extra_values))
        default_pool = (
            DATES
            if column.startswith("data_")
            else IDS if column.startswith("id_") else TEXTS
        )
        return rng.choice(VALUE_POOLS.get(column, default_pool))

    return {column: generate_cell(column) for column in columns}


def _generate_file_timestamps(rng):
    return {
        "created_at": rng.choice([None, *TIMESTAMPS]),
        "updated_at": rng.choice(TIMESTAMPS),
    }


def _generate_ledger_entries(rng):
    entries = [
        {
            "instituicao": rng.choice(INSTITUTIONS),
            **_generate_cells(rng, LEDGER_COLUMNS + DETAIL_COLUMNS),
        }
        for _ in range(1200)
    ]
    entries += rng.choices(entries, k=80)
    entries += [
        entry | {"observacao": rng.choice(MISSING_VALUES)}
        for entry in rng.sample(entries, 80)
    ]
    row_numbers = rng.sample(range(-50_000, 200_000), len(entries) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    return [{"row_no": row_no, **entry} for row_no, entry in zip(row_numbers, entries)]


def _generate_snapshot_rows(rng):
    lines = [
        {"instituicao": institution, "exported_at": exported_at, "line_no": line_no}
        | _generate_cells(
            rng, LEDGER_COLUMNS, RAW_ONLY_VALUES + ["€5", "感謝", "a\u0303o"]
        )
        | {"id_lancamento": rng.choice(IDS[:8] + MISSING_VALUES + ["N/A", "¹"])}
        for institution in sorted(set(INSTITUTIONS))
        for exported_at in rng.sample(TIMESTAMPS, rng.randint(1, 7))
        for line_no in rng.sample(range(-70, 200), rng.choice([1, 4, 20]))
    ]
    reexported_lines = [
        line | {"exported_at": line["exported_at"] + timedelta(hours=1)}
        for line in lines
    ]
    lines += rng.sample(reexported_lines, len(reexported_lines) // 2)
    lines += rng.choices(lines, k=60)
    return [line | {"received_at": rng.choice(TIMESTAMPS)} for line in lines]


def _generate_export_bytes(rng):
    column_by_header = {header: name for name, header in EXPORT_HEADERS.items()}
    header = rng.choices(
        [*column_by_header, "Extra", "extra", "valor", "", "a.b`c"],
        k=rng.randint(1, 24),
    )
    always_quote = rng.random() < 0.3

    def format_csv_row(values):
        return ";".join(
            (
                '"' + v.replace('"', '""') + '"'
                if always_quote or set(v) & set(';"\r\n')
                else v
            )
            for v in values
        )

    lines = [""] * rng.randint(0, 1) + [format_csv_row(header)]
    for _ in range(rng.choice([0, 3, 10, 10, 10, 450])):
        cells = _generate_cells(rng, EXPORT_HEADERS, RAW_ONLY_VALUES)
        values = [cells.get(column_by_header.get(name)) or "" for name in header] + [
            "",
            "x",
        ]
        lines.append(
            format_csv_row(
                values[: len(header) + rng.choice([0] * 8 + [-30, -1, 1, 2])]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(lines) + line_ending * rng.randint(0, 2)
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")


def _generate_export_files(rng):
    file_names = [
        "a.csv"
    ] * 3 + "b.csv|é (1).csv|.csv|c.CSV|d.csv.tmp|e.crdownload|f.zip".split("|")
    contents = [_generate_export_bytes(rng) for _ in range(45)] + [
        b"",
        b"",
        b"\r\n\n",
        b"\xef\xbb\xbf",
    ]
    rng.shuffle(contents)
    return [
        {
            "file_id": n,
            "source_id": rng.randint(0, 10),
            "file_name": rng.choice(file_names),
        }
        | {"file_bytes": content, **_generate_file_timestamps(rng)}
        for n, content in enumerate(contents)
    ]


def _generate_bucket_objects(rng):
    timestamp_prefixes = (
        "|20260301_101500_|20260301101500_|20260303_256161_|20261399_|20260301_|00000101_|"
        "00010101_|99991231_235959_|20260301_235960_|202603011015001234_|15821010_|x20260302_"
    ).split("|")
    table_names = (
        "dim_conta|dim_conta_rpa|_rpa|dim_conta_20260304||a_rpa_b|x.parquet".split("|")
    )
    paths = {
        "bronze",
        "bronze/a.csv",
        "gold/a.parquet",
        "bronze/a/",
        "/a/b.csv",
        "Bronze/a/b.csv",
    }
    for i in range(300):
        folder = rng.choice(["a", "a", "a", "b", "a/2026-01-01", "", "A", "unknown"])
        suffix = rng.choice([".csv"] * 4 + [".CSV", ".parquet", ".csv\n", ""])
        paths.add(
            f"{rng.choice(['bronze', 'bronze', 'silver'])}/{folder}/{i % 40}{suffix}"
        )
        paths.add(
            f"gold/{folder}/{rng.choice(timestamp_prefixes)}{rng.choice(table_names)}.parquet"
        )
    return [
        {"object_path": path, "size_bytes": rng.choice([None, 0, -1, 1, 5, 5, 2**40])}
        | {
            "content_type": rng.choice([None, "", "text/csv"]),
            **_generate_file_timestamps(rng),
        }
        for path in sorted(paths)
    ]


def _generate_cost_centers(rng):
    parents = {n: n - 1 for n in range(1, 20)} | {
        20: 20,
        21: 20,
        22: 24,
        23: 22,
        24: 23,
        25: None,
    }
    parents |= {n: rng.randrange(n) for n in range(26, 70)}
    return [
        (node, parent, rng.choice(INSTITUTIONS), rng.choice(CENTRES + MISSING_VALUES))
        for node, parent in parents.items()
    ]


def _generate_accrual_adjustments(rng):
    dates = [None, date(2025, 1, 1), date(2025, 3, 31), date(2031, 7, 1)]
    amounts = [None, Decimal("-5.25"), Decimal("100.00")]
    institutions = [*INSTITUTIONS, "ONLY ACCRUALS"]
    adjustments = [
        (n, rng.choice(institutions), rng.choice(dates), None, rng.choice(amounts))
        for n in range(40)
    ]
    return adjustments + adjustments[:10]


def generate_edge_case_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    folders = ["a", "a", None, "", "b", None, "no_objects", None, "A", None]
    return {
        "institutions": [
            (n, *pair) for n, pair in enumerate(zip(INSTITUTIONS, folders), 1)
        ],
        "export_files": _generate_export_files(rng),
        "bucket_objects": _generate_bucket_objects(rng),
        "ledger_entries": _generate_ledger_entries(rng),
        "snapshot_rows": _generate_snapshot_rows(rng),
        "cost_centers": _generate_cost_centers(rng),
        "accrual_adjustments": _generate_accrual_adjustments(rng),
        "classification_rules": [
            (9, "instituicao", "IGREJA", "Igreja", None, None),
            (2, "instituicao", "MISSAO D'O", "Junta Missionária", None, None),
            (30, "instituicao", "A", "Outra ${classe}", None, None),
            (4, "forma_pagamento", "DEBITO", "Transferência", None, None),
            (5, "forma_pagamento", "CARTAO", "Cartão", True, 2),
            (6, "forma_pagamento", "P_X", "Curinga", False, 9),
            (7, "forma_pagamento", "%", "Literal", True, None),
            (8, "origem", "A PAGAR", "Conta a Pagar", None, None),
            (10, "tipo_conta", "C", "Corrente", None, None),
            (11, "tipo_conta", "", "Qualquer", None, None),
            (12, "centro_custo", "ALOCADO", "Sem centro", None, None),
            (13, "centro_custo", "MISSOES", "Missões", None, None),
        ],
    }


def write_edge_case_tables(output_dir, seed=7):
    for name, records in generate_edge_case_tables(seed).items():
        pq.write_table(
            create_arrow_table(name, records), f"{output_dir}/{name}.parquet"
        )
