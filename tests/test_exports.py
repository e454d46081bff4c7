"""Tests for reading valid, large, malformed and compressed exports. All files are synthetic."""

import csv
import io
import os
import random
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ledgerloom.errors import MissingInputError
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.plans import queries as plans
from ledgerloom.plans import silver
from ledgerloom.sources import exports, folders, inventory, queries
from ledgerloom.sources.damaged import salvage_entries
from ledgerloom.sources.large_files import read_in_blocks
from ledgerloom.sources.unpacking import tables
from ledgerloom.storage.layers import read_layer
from tests.support import export_files, create_df, rows, session_settings

PARSE_RATE_EXPR = "least(count(entry_date), count(amount)) / count(*)"


def sources(spark, count=2):
    return create_df(
        spark, "institutions", [(n, f"Fé {n}", f"f{n}") for n in range(1, count + 1)]
    )


def generate_random_table(seed, num_records):
    rng = random.Random(seed)
    tokens = ["a", "é", ";", '"', '""', "\n", "\n\n", "\r\n", "\\", " ", "\r"]
    return [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(num_records)
    ]


def to_csv_bytes(table, encoding="utf-8", line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_terminator).writerows(table)
    return buffer.getvalue().encode(encoding)


def to_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def test_csv_round_trip_preserves_records(spark, as_if_large):
    table = generate_random_table(1, 3 * exports.RECORDS_PER_BLOCK + 1) + [
        ['x";\n' * 200_000, "", ""]
    ]
    files_df = export_files(
        spark, to_csv_bytes(table, "utf-8-sig"), to_csv_bytes(table, "latin-1", "\r\n")
    )
    records_df = exports.ParsedExports.of_files(files_df).numbered_per_file("n")
    expected = [
        (f, n, table[0], fields)
        for f in (1, 2)
        for n, fields in enumerate(table[1:], 1)
    ]
    assert rows(records_df, "file_id", "n", "header", "fields") == expected


def test_csv_round_trip_preserves_records_across_input_splits(
    spark, tmp_path, as_if_large
):
    table = generate_random_table(2, 150) + [["\n" * 40, "Ã©", "end"]]
    contents = {
        "a.csv": b"\n" * 9 + to_csv_bytes(table),
        "b [1].csv": to_csv_bytes(table, "latin-1", "\r\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.rstrip())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        blocks_df = read_in_blocks(
            spark, [str(tmp_path / name) for name in contents], 4
        )
    records_df = exports.ParsedExports(blocks_df).numbered_per_file("n")
    expected = [
        (n, table[0], fields) for n, fields in enumerate(table[1:], 1) for _ in contents
    ]
    assert rows(records_df, "n", "header", "fields") == expected


def test_extra_headers_get_unique_column_names(spark):
    files_df = export_files(
        spark,
        "Valor;valor;Id Lançamento;;Obs;OBS;row_no\n1;2;3;4;5;6;7".encode(),
        b"Obs\nN/A",
    )
    silver_df = silver.consolidate(files_df, sources(spark))
    columns = [
        "valor",
        "valor_2",
        "id_lancamento",
        "sem_nome",
        "obs_2",
        "obs",
        "row_no_2",
    ]
    assert rows(silver_df, "row_no", *columns) == [(1, *"1234567"), (2, *[""] * 7)]


def test_wide_export_has_every_column_cleansed(spark):
    headers = [f"extra_{n}" for n in range(300)]
    files_df = export_files(
        spark, to_csv_bytes([headers, ["Saída"] * 300]), "Id Lançamento\n7".encode()
    )
    silver_df = silver.consolidate(files_df, sources(spark))
    assert rows(silver_df, "row_no", "id_lancamento", *headers) == [
        (1, "", *["Saida"] * 300),
        (2, "7", *[""] * 300),
    ]


@pytest.mark.parametrize("split_bytes", [0, silver.SPLIT_BYTES], ids=["split", "whole"])
def test_malformed_quotes_parse_identically_from_table_and_folder(
    spark, tmp_path, split_bytes
):
    lines = "".join(f'{n};"first\nsecond ""{n}"""\n' for n in range(500))
    memos = ['tubo de 5" novo', 'de 5" a 7"', '"sem fim', "sound"]
    contents = [f"Valor;Histórico\n1;{memo}\n{lines}".encode() for memo in memos]
    for n, content in enumerate(contents, 1):
        (tmp_path / f"f{n}").mkdir()
        (tmp_path / f"f{n}" / "a+b 100%.csv").write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        folder_rows = rows(
            silver.consolidate_folder(str(tmp_path), sources(spark, 4), split_bytes)
        )
    assert folder_rows == rows(
        silver.consolidate(export_files(spark, *contents), sources(spark, 4))
    )
    assert len(folder_rows) == 4 * 501


def test_unbalanced_quote_does_not_produce_oversized_block(spark, tmp_path):
    for name, memo in (("stray.csv", 'tubo de 5" novo'), ("sound +1%.csv", '"tubo"')):
        (tmp_path / name).write_text(f"a;b\n1;{memo}\n" + "2;x\n" * 2000)
    blocks_df = read_in_blocks(spark, [str(path) for path in tmp_path.iterdir()])
    assert set(rows(blocks_df, "file_id", "length(block) < 1000")) == {
        (f"file:{tmp_path}/sound +1%.csv", True)
    }


def test_consolidate_raises_without_valid_input_files(spark):
    files_df = export_files(
        spark, b"", {"file_name": "a.CSV", "file_bytes": b"Valor\n1"}
    )
    with pytest.raises(MissingInputError):
        silver.consolidate(files_df, sources(spark))


def test_records_with_extra_fields_are_quarantined_with_record_number(spark):
    content = b"a;b\n" + b"1;2\n\n" * 250 + b'short\n1;"x;y";\n'
    audit_df, quarantined_df = exports.audit_parsing(export_files(spark, content))
    assert rows(audit_df) == [(1, "UTF-8", 2, 250, 1, 1, 252)]
    assert rows(quarantined_df, "file_id", "record_no", "record") == [
        (1, 252, '1;"x;y";')
    ]


def test_only_latest_export_per_folder_is_selected_and_read(spark, tmp_path):
    contents = {
        "f1/old.csv": (100, b"Valor\n1"),
        "f1/2026/relatório (2) 100%.csv": (
            200,
            "Valor;Tipo\n2;Saída".encode("latin-1"),
        ),
        "f1/newer.csv.tmp": (300, b"Valor\n3"),
        "f1/empty.csv": (400, b""),
        "f2/a.csv": (100, "Tipo;Valor\nEntrada;4\n".encode("utf-8-sig")),
        "stranger/a.csv": (100, b"Valor\n5"),
    }
    for name, (mtime, content) in contents.items():
        path = tmp_path / "bronze" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))

    audit_df = inventory.audit_export_selection(
        folders.list_objects(spark, str(tmp_path)), sources(spark)
    )
    assert rows(audit_df.filter("selected"), "object_path", "string(file_time)") == [
        ("bronze/f1/2026/relatório (2) 100%.csv", "1970-01-01 00:03:20"),
        ("bronze/f2/a.csv", "1970-01-01 00:01:40"),
    ]
    silver_df = silver.consolidate_folder(str(tmp_path / "bronze"), sources(spark))
    assert rows(silver_df, "row_no", "instituicao", "tipo", "valor") == [
        (1, "Fé 1", "Saida", "2"),
        (2, "Fé 2", "Entrada", "4"),
    ]


def test_damaged_exports_are_salvaged(spark):
    header = "Tipo;Histórico;Valor\n"
    malformed_csv = (
        'A;tubo de 5" novo;1\nB;"diz "sim; sim" hoje";2\nC;"sem fim;3\nD;tela 7";4\n'
    )
    malformed_csv += 'E;"a\nb";5\n'
    files_df = export_files(
        spark,
        (header + malformed_csv).encode(),
        {
            "file_name": "a.csv.tmp",
            "file_bytes": (header + "F;ação;6\nG;luz;1.2").encode(),
        },
        {
            "file_name": "a.crdownload",
            "file_bytes": (header + "H;pão;7\nI;pã").encode()[:-1],
        },
        (header + 'J;"cortado; aqui').encode(),
        (header + 'sound;"not; touched";8').encode(),
        {"file_name": "a.zip.tmp", "file_bytes": b"PK\x03\x04\n\xff;no ledger"},
    )
    assert rows(salvage_entries(files_df), "tipo", "historico", "valor", "damage") == [
        ("A", 'tubo de 5" novo', "1", "quotes"),
        ("B", 'diz "sim; sim" hoje', "2", "quotes"),
        ("C", "sem fim", "3", "quotes"),
        ("D", 'tela 7"', "4", "quotes"),
        ("E", "a\nb", "5", None),
        ("F", "acao", "6", None),
        ("G", "luz", "", "torn"),
        ("H", "pao", "7", None),
        ("I", "", "", "torn"),
        ("J", "", "", "torn"),
    ]


def test_truncation_at_any_byte_never_yields_wrong_amount(spark):
    content = (
        'Histórico;Valor;Tipo\r\n"a;b";"1.250,00";x\r\n"c\r\nd";33,10;y\r\n'.encode()
    )
    files_df = export_files(
        spark,
        *(content[:offset] for offset in range(len(content) + 1)),
        file_name="a.tmp",
    )
    salvaged_rows = rows(salvage_entries(files_df), "file_id", "valor", "damage")
    assert {amount for _, amount, _ in salvaged_rows} == {"", "1.250,00", "33,10"}
    assert salvaged_rows[-2:] == [
        (len(content) + 1, "1.250,00", None),
        (len(content) + 1, "33,10", None),
    ]


def test_all_records_in_truncated_sample_files_are_salvaged(spark, sample_dir):
    expected = []
    for file in (
        pq.read_table(f"{sample_dir}/export_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        if file["file_name"].endswith((".tmp", ".crdownload")):
            text = file["file_bytes"].removeprefix(b"\xef\xbb\xbf").decode("latin-1")
            records = [
                r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r
            ]
            expected += [
                (file["file_id"], record_no) for record_no in range(1, len(records))
            ]
    salvaged_df = queries.read_damaged_exports(spark, sample_dir)
    assert (
        rows(salvaged_df.filter("file_table = 'export_files'"), "file_id", "record_no")
        == expected
    )

    repaired_df = add_typed_columns(
        salvaged_df.filter("file_table = 'suspect_files' AND damage = 'quotes'")
    )
    assert repaired_df.selectExpr(PARSE_RATE_EXPR).first()[0] > 0.9


def test_suspect_sample_files_parse_identically_split_and_unsplit(
    spark, sample_dir, tmp_path
):
    contents = pq.read_table(f"{sample_dir}/suspect_files.parquet")[
        "file_bytes"
    ].to_pylist()
    for n, content in enumerate(contents, 1):
        (tmp_path / f"f{n}").mkdir()
        (tmp_path / f"f{n}" / "export.csv").write_bytes(content)
    institutions_df = sources(spark, len(contents))
    split_df = silver.consolidate_folder(str(tmp_path), institutions_df, split_bytes=0)
    assert rows(split_df) == rows(
        silver.consolidate(export_files(spark, *contents), institutions_df)
    )


def test_workbooks_and_archives_are_read_like_csv(spark):
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    workbook = to_zip_bytes(
        {
            "xl/workbook.xml": f"""<workbook {namespace} xmlns:r="links">
                <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
            "xl/_rels/workbook.xml.rels": """<Relationships>
                <Relationship Id="a" Target="worksheets/sheet1.xml"/>
                <Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
            "xl/sharedStrings.xml": f"""<sst {namespace}><si><t>Data</t></si><si><t>Tipo</t></si>
                <si><r><t>Va</t></r><r><t>lor</t></r></si></sst>""",
            "xl/styles.xml": f"""<styleSheet {namespace}>
                <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>""",
            "xl/worksheets/sheet2.xml": f"""<worksheet {namespace}><sheetData>
                <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
                <row><c r="A2" s="1"><v>45658</v></c><c r="C2"><v>-1234.5599999999999</v></c></row>
                <row/>
                <row><c r="B3" t="b"><v>1</v></c><c r="F3" t="str"><v>side note</v></c></row>
                <row><c r="B4" t="inlineStr"><is><t>Saída</t></is></c><c r="C4"><v>100</v></c></row>
                </sheetData></worksheet>""",
        }
    )
    archive = to_zip_bytes(
        {"a.csv": "Tipo;Valor\nSaída;5".encode("latin-1"), "b.xlsx": workbook}
    )
    file_specs = [
        (1, "a.csv", b"Valor\nreplaced"),
        (1, "a.XLSX", workbook),
        (2, "a.zip", archive),
        (3, "a.csv", b"Valor\n9"),
        (3, "a.zip", b"PK\x03\x04 not really"),
        (3, "a.zip", to_zip_bytes({"x.txt": ""})),
    ]
    files = [
        {"source_id": source_id, "file_name": name, "file_bytes": content}
        | {"created_at": datetime(2026, 1, day)}
        for day, (source_id, name, content) in enumerate(file_specs, 1)
    ]
    entries_df, unreadable_df = silver.consolidate_packed(
        export_files(spark, *files), sources(spark, 3)
    )
    sheet_rows = [
        ("01/01/2025", "", "-1234,56"),
        ("", "TRUE", ""),
        ("", "Saida", "100"),
    ]
    ledgers = {
        "Fé 1": sheet_rows,
        "Fé 2": [("", "Saida", "5"), *sheet_rows],
        "Fé 3": [("", "", "9")],
    }
    expected = [
        (name, *fields) for name, records in ledgers.items() for fields in records
    ]
    assert rows(
        entries_df, "row_no", "instituicao", "data_lancamento", "tipo", "valor"
    ) == [(row_no, *entry) for row_no, entry in enumerate(expected, 1)]
    assert rows(unreadable_df, "file_id") == [(5,), (6,)]


def test_compressed_sample_files_yield_one_ledger_per_source(
    spark, sample_dir, tmp_path
):
    entries_df = plans.read_workbook_exports(spark, sample_dir, str(tmp_path))
    unreadable_ids = {
        n for (n,) in rows(read_layer(spark, str(tmp_path / "unreadable")), "file_id")
    }
    names_by_source = {
        row["source_id"]: row["instituicao"]
        for row in pq.read_table(f"{sample_dir}/institutions.parquet").to_pylist()
    }
    files = pq.read_table(f"{sample_dir}/packed_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["file_name"], -file["file_id"]))
    files.sort(key=lambda file: file["created_at"] or file["updated_at"], reverse=True)
    expected = Counter()
    for file in files:
        if (
            file["source_id"] in names_by_source
            and file["file_bytes"]
            and file["file_id"] not in unreadable_ids
        ):
            name = names_by_source.pop(file["source_id"])
            for _, content in tables(file["file_bytes"]):
                buffer = io.StringIO(
                    content.decode("latin-1").removeprefix("ï»¿"), newline=""
                )
                records = [
                    record for record in csv.reader(buffer, delimiter=";") if record
                ]
                expected[name] += sum(
                    len(record) <= len(records[0]) for record in records[1:]
                )
    assert Counter(name for (name,) in rows(entries_df, "instituicao")) == expected
    assert add_typed_columns(entries_df).selectExpr(PARSE_RATE_EXPR).first()[0] > 0.9
