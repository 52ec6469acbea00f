"""Test CSV reads and writes against Python's csv module, using synthetic adversarial text."""

import csv
import gzip
import hashlib
import io
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, transform

from tests.support import make_df, collect_sorted_rows, utc
from tillhouse.functions import csv_text
from tillhouse.sources import exports
from tillhouse.sources.exports import CsvExport, MalformedFileError
from tillhouse.sources.formats import CSV, overwrite_tables
from tillhouse.sources.store_files import scan_files, with_fingerprint

SINGLE_LINE_FRAGMENTS = [
    "a",
    "b",
    ",",
    '"',
    '""',
    " ",
    "\\",
    "#",
    "$1",
    "\t",
    "\u00e9",
    "\U0001f33f",
]
FIELD_FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\n\n", "\r\n", "\r"]
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def small_splits(monkeypatch):
    monkeypatch.setattr(exports, "SPLIT_BYTES", 900)


def generate_adversarial_records(seed, count, fragments=FIELD_FRAGMENTS):
    rng = Random(seed)
    return [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(count)
    ]


def as_csv(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [("x", "y", "z"), *records]
    )
    return buffer.getvalue()


def write_and_open_csv(spark, path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return CsvExport.open(spark, str(path))


def collect_in_line_order(df):
    numbered_rows = collect_sorted_rows(
        df.select("line_no", *df.drop("line_no").columns)
    )
    assert len({row[0] for row in numbered_rows}) == len(numbered_rows)
    return [row[1:] for row in numbered_rows]


def parse_in_column(spark, text):
    values = transform(
        csv_text.records(col("text"), lone_cr_is_text=True), csv_text.values
    )
    return make_df(spark, "text string", [(text,)]).select(values).first()[0]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_column_parser_round_trips_records(spark, ending):
    records = generate_adversarial_records(1, 400)
    assert parse_in_column(spark, as_csv(records, ending))[1:] == [
        list(r) for r in records
    ]


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ("", []),
        ("\ufeff\r\n \n", []),
        ('\ufeff"a",b\r\n\r\n1,\r\n,', [["a", "b"], ["1", ""], ["", ""]]),
        ('a\n5" nail\n6" nail', [["a"], ['5" nail'], ['6" nail']]),
        ('a\n""\n\ufeffx\ry', [["a"], [""], ["\ufeffx\ry"]]),
    ],
)
def test_column_parser_handles_boms_blank_lines_and_stray_quotes(spark, text, records):
    assert parse_in_column(spark, text) == records


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    records = [['"\n,' * 200_000, *["x"] * 50_000]]
    assert parse_in_column(spark, as_csv(records))[1:] == records


def test_csv_table_round_trips_special_characters(spark, tmp_path):
    records = generate_adversarial_records(2, 400)
    df = make_df(spark, "x string, y string, z string", records)
    assert collect_sorted_rows(
        overwrite_tables({"t": df}, str(tmp_path), CSV)["t"]
    ) == sorted(records)


@pytest.mark.usefixtures("small_splits")
def test_file_without_multiline_fields_is_split_and_preserves_order(spark, tmp_path):
    records = generate_adversarial_records(3, 600, SINGLE_LINE_FRAGMENTS)
    df = write_and_open_csv(spark, tmp_path / "t.csv", as_csv(records, "\r\n")).read()
    assert df.select(spark_partition_id()).distinct().count() > 8
    assert collect_in_line_order(df) == records


def test_reads_small_file_with_multiline_fields(spark, tmp_path):
    records = generate_adversarial_records(4, 300)
    assert (
        collect_in_line_order(
            write_and_open_csv(spark, tmp_path / "t.csv", as_csv(records)).read()
        )
        == records
    )


def test_quoted_carriage_return_is_not_a_line_break(spark, tmp_path):
    records = [("a\rb", "c", "d")]
    assert (
        collect_in_line_order(
            write_and_open_csv(spark, tmp_path / "t.csv", as_csv(records)).read()
        )
        == records
    )


@pytest.mark.usefixtures("as_if_large", "small_splits")
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_large_file_with_multiline_fields_across_splits(spark, tmp_path, ending):
    records = generate_adversarial_records(5, 600)
    text = "\ufeff\n" + as_csv(records, ending) + f'{ending}5" nail,"two\nlines",x'
    df = write_and_open_csv(spark, tmp_path / "t.csv", text).read()
    assert collect_in_line_order(df) == [*records, ('5" nail', "two\nlines", "x")]


@pytest.mark.parametrize("split_bytes", [4016, exports.SPLIT_BYTES])
def test_fuzzed_input_matches_python_csv_reader_or_is_rejected(
    spark, monkeypatch, tmp_path, split_bytes
):
    monkeypatch.setattr(exports, "SPLIT_BYTES", split_bytes)
    rng, defects, records = Random(7), [], []
    for folder in ("all", "sound"):
        (tmp_path / folder).mkdir()
    for file_index in range(50):
        fragments = rng.choices(["a", "a", ",", ",", '"', "\n", "\r", "\r\n"], k=14)
        # The long column name puts the small split's boundary inside the random fragments.
        text = (
            "x" * 4000 + "x,y,z" + rng.choice(["\n", "\r", "\r\n"]) + "".join(fragments)
        )
        _, *rows, last_row = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        field_count_defect = (
            "surplus_fields" if any(len(row) > 3 for row in rows) else None
        )
        defects.append(field_count_defect if last_row == ["end"] else "unclosed_quote")
        (tmp_path / f"all/{file_index}.csv").write_bytes(text.encode())
        if not defects[-1]:
            (tmp_path / f"sound/{file_index}.csv").write_bytes(text.encode())
            records += [
                tuple(value or None for value in [*row, "", ""][:3]) for row in rows
            ]

    export = CsvExport.open(spark, str(tmp_path / "all"))
    assert [part.defect for part in export.parts] == defects and len(set(defects)) == 3
    with pytest.raises(MalformedFileError, match="surplus_fields, unclosed_quote"):
        export.read()
    assert (
        collect_in_line_order(CsvExport.open(spark, str(tmp_path / "sound")).read())
        == records
    )


def test_multiline_records_are_reassembled_per_part_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text('file,text,number\n"a\nb",c,d\n')
    (tmp_path / "2.csv").write_text('file,text,number\ne,f,g\nh,"i\n\n""j""",k')
    assert collect_in_line_order(CsvExport.open(spark, str(tmp_path)).read()) == [
        ("a\nb", "c", "d"),
        ("e", "f", "g"),
        ("h", 'i\n\n"j"', "k"),
    ]


def test_part_files_are_read_in_name_order_with_per_file_headers(spark, tmp_path):
    parts = {
        "part-10 [b].csv": "\ufeff\r\ny,x,note\r\n6,5,late\r\n",
        "part-9%20.csv": 'x,y\n3,"4\n"\n',
        "part-1.csv": "x,y\n1,2\n",
        "part-2.csv": "",
    }
    for name, text in parts.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "part-11.csv.gz").write_bytes(gzip.compress(b"x,y\n7,8\n"))
    (tmp_path / "part-12.csv.gz").write_bytes(gzip.compress(b""))
    export = CsvExport.open(spark, str(tmp_path))
    assert export.header == {"x", "y"} and not export.has_changed()
    assert collect_in_line_order(export.read()) == [
        ("1", "2", None),
        ("3", "4\n", None),
        ("5", "6", "late"),
        ("7", "8", None),
    ]


def test_header_names_are_made_unique(spark, tmp_path):
    export = write_and_open_csv(
        spark, tmp_path / "t.csv", "ID,id,id,,a.b c,line_no\n1,2,3,4,5,6\n"
    )
    df = export.read(expected=["id"])
    assert df.columns == [
        "ID_3",
        "id",
        "id_2",
        "column_4",
        "a.b c",
        "line_no_2",
        "line_no",
    ]
    assert collect_sorted_rows(df) == [("1", "2", "3", "4", "5", "6", 1)]


def test_order_column_overrides_file_order(spark, tmp_path):
    export = write_and_open_csv(spark, tmp_path / "t.csv", "seq,x\n9,late\n-2,early\n")
    assert collect_in_line_order(export.read(order_column="seq")) == [
        ("-2", "early"),
        ("9", "late"),
    ]
    with pytest.raises(Exception, match="without a whole number"):
        export.read(order_column="x").collect()


def test_missing_file_raises_and_empty_file_has_no_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CsvExport.open(spark, str(tmp_path / "absent.csv"))
    empty_export = write_and_open_csv(spark, tmp_path / "empty.csv", "")
    assert (empty_export.header, empty_export.read().count()) == (set(), 0)


def test_fingerprint_depends_on_content_and_line_order(spark, tmp_path):
    texts = [
        "h\nA\nB\nB\nA\n",
        "h\nB\nA\nA\nB\n",
        "h\nA\nB\nB\nA",
        "h\r\nA\r\nB\r\nB\r\nA\r\n",
    ]
    fingerprints = [
        write_and_open_csv(spark, tmp_path / "t.csv", text).fingerprint
        for text in texts
    ]
    assert len(set(fingerprints)) == len(texts)
    assert (
        write_and_open_csv(spark, tmp_path / "renamed.csv", texts[0]).fingerprint
        == fingerprints[0]
    )


def test_fingerprint_ignores_session_split_size(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(exports, "SPLIT_BYTES", 2000)
    text = as_csv(generate_adversarial_records(6, 600))
    original_fingerprint = write_and_open_csv(
        spark, tmp_path / "t.csv", text
    ).fingerprint
    configure(SMALL_SPLIT_CONF)
    assert (
        write_and_open_csv(spark, tmp_path / "t.csv", text).fingerprint
        == original_fingerprint
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "900"


def test_store_file_scan_hashes_exact_bytes_including_empty_files(spark, tmp_path):
    contents = {
        "store 1/sales.csv": "\ufeffa\r\n\u00e9".encode(),
        "store 2/products.csv": b"",
    }
    for name, content in {**contents, "store 2/notes.txt": b"ignored"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files_df = with_fingerprint(scan_files(spark, str(tmp_path), utc("2026-07-01")))
    sales_hash, products_hash = (
        hashlib.sha256(content).hexdigest() for content in contents.values()
    )
    assert collect_sorted_rows(files_df.select("dataset", "sha256", "size_bytes")) == [
        ("products", products_hash, 0),
        ("sales", sales_hash, 8),
    ]
