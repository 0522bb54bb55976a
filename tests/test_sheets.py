import datetime as dt
import re

from pyspark.sql import functions as F

from scoopline.functions.quantities import quantity_of_match_form
from scoopline.functions.similarity import ratio_py
from scoopline.functions.text import match_form_py
from scoopline.operators.catalog import short_enough
from scoopline.operators.sheet_parse import fill_section_context, match_cells
from scoopline.plans import sheet_jobs as sj
from scoopline.session import cut_lineage
from scoopline.sources import sheets

from .conftest import normalize, plan_of

# An order sheet made up for the tests: a wide and a narrow block side by side, and a misspelt name.
SHEET = """Pedido;;fecha 05/03/2024;;;;
Producto;pozo;salon;mandar;Salsas;;mandar
FRUTILLA ;1 1/4;2;3;Salsa Caramelo;9;2
frutila;;1;-1/4;;;
nada;1;1;1;;;
"""


def _uploads(spark, files):
    at = dt.datetime(2024, 3, 5)
    return spark.createDataFrame([(name, at, bytearray(content)) for name, content in files.items()],
                                 "source string, received_at timestamp_ntz, content binary")


def test_clean_sheet_sums_records_of_both_blocks(spark, tmp_path):
    tables = {
        "sheet_files": _uploads(spark, {"a.csv": SHEET.encode()}),
        "catalog_products": spark.createDataFrame(
            [(1, " 10 ", "Frutilla", "Helados", "Sabores"), (2, "20", "Salsa Caramelo", None, "Salsas")],
            "line_no int, id_text string, name string, family string, category string"),
        "name_aliases": spark.createDataFrame([], "alias string, target string"),
        "section_rules": spark.createDataFrame([], "section string, priority int, pattern string, replacement string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(tuple(r) for r in sj.clean_sheets(spark, str(tmp_path)).collect())
    assert got == [("a.csv", "10", "Frutilla", "Helados", "sabores", 1.25, 3.0, 2.75, "05/03/2024"),
                   ("a.csv", "20", "Salsa Caramelo", "", "salsas", 0.0, None, 2.0, "05/03/2024")]


def test_grid_honours_quotes_pads_rows_and_blanks_missing_values(spark):
    content = b'a,"b, ""c""",d\r\n\r\n1,NA\r\n"two\nlines", x ,n/a\r\n'
    got = {r.row_idx: list(r.cells) for r in sheets.scan_cell_grid(_uploads(spark, {"q.csv": content})).collect()}
    assert got == {0: ["a", 'b, "c"', "d"], 1: ["1", "", ""], 2: ["two\nlines", " x ", ""]}


def test_records_without_quotes_are_split_without_a_pattern(spark):
    # made-up sheets, one per delimiter, with and without quotes
    files = {f"{i}{quoted}.csv": f"a{d}b{d}{d}\n{quoted}x{quoted}{d}{d}y\n".encode()
             for i, d in enumerate(";,|\t") for quoted in ("", '"')}
    grid = sheets.scan_cell_grid(_uploads(spark, files))
    assert {r.source: r.cells for r in grid.collect() if r.row_idx == 0} == dict.fromkeys(files, ["a", "b", "", ""])
    assert {r.source: r.cells for r in grid.collect() if r.row_idx == 1} == dict.fromkeys(files, ["x", "", "y", ""])
    assert "split(" in plan_of(grid)


def test_delimiter_choice_reads_a_file_once(spark):
    assert plan_of(sheets.detect_delimiters(_uploads(spark, {"a.csv": b"a;b\n"}))).count("regexp_extract_all(") == 1


def test_empty_fields_are_dropped_before_unquoting(spark):
    parsed = cut_lineage(sheets.parse_uploads(_uploads(spark, {"a.csv": b'a;;""\n;NA;b\n'})))
    cells = sheets.sheet_cells(parsed)
    assert sorted((r.row_idx, r.col_idx, r.cell) for r in cells.collect()) == [(0, 0, "a"), (1, 2, "b")]
    assert re.search(r"NOT \(raw#\d+ = \)", plan_of(cells))


def test_sections_are_filled_once_for_matching(spark):
    cells = fill_section_context(spark.createDataFrame(
        [("a.csv", 0, 0, "lime", None), ("a.csv", 1, 0, "limes", None), ("a.csv", 1, 1, "2", None)],
        "source string, row_idx int, col_idx int, match string, label string"))
    matched = match_cells(
        cells, spark.createDataFrame([], "section string, priority int, pattern string, replacement string"),
        spark.createDataFrame([], "alias string, target string"),
        spark.createDataFrame([("lime", "ices")], "key string, category string"))
    assert sorted((r.row_idx, r.key, r.method, r.width) for r in matched.filter("key is not null").collect()) == [
        (0, "lime", "exact", 4), (1, "lime", "fuzzy", 4)]
    assert plan_of(matched).count("Window [") == 1


def test_texts_too_long_for_any_key_are_not_compared(spark):
    texts = spark.createDataFrame([("x" * n,) for n in range(1, 40)], "text string")
    keys = spark.createDataFrame([("frutilla",), ("lime",)], "k string")
    assert max(len(r.text) for r in short_enough(texts, keys, 0.88).collect()) == 10  # 2 * 8 / (8 + 10) >= 0.88


def test_sheet_date_prefers_the_line_with_the_word(spark):
    files = {"word.csv": b"x 1/2/2023\nFecha: 7-8-24\n", "any.csv": b"31/2/2024 y 3.4.1999\n",
             "mixed.csv": b"fecha 1/2-2024\n"}
    got = {r.source: r.sheet_date for r in sheets.detect_sheet_dates(_uploads(spark, files)).collect()}
    assert got == {"word.csv": "07/08/2024", "any.csv": "03/04/1999", "mixed.csv": None}


def test_match_form_laws():
    # made-up spellings for the test
    assert match_form_py("  Dulce de   LECHE ") == "dulce de leche"
    assert match_form_py("Mantecól bañado") == "mantecol banado"
    assert match_form_py("Ca�ada") == "canada"
    assert match_form_py("½") == "1⁄2"
    for s in ["Árbol  Ñandú", "x y", "ÉCLAIR"]:
        assert match_form_py(match_form_py(s)) == match_form_py(s)


def test_match_form_native_and_udf_agree(spark):
    from pyspark.sql import functions as F

    from scoopline.functions.text import match_form

    # made-up cell texts covering ASCII and non-ASCII rows
    texts = ["Plain  Text", "\tTabs\r\n", "Ñandú", "café  au lait", "", None, "�oqui", "ﬁne"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(match_form(F.col("t"))).collect()]
    assert got == [match_form_py(t) for t in texts]


def test_commas_of_quantities_need_no_pattern(spark):
    cells = spark.createDataFrame([("2,5",), ("1,5 kg",), ("-,5",), ("infinity",), ("name",)], "c string")
    got = cells.select(quantity_of_match_form(F.col("c")).alias("q"))
    assert [r.q for r in got.collect()] == [2.5, None, -0.5, float("inf"), None]
    assert "regexp_replace(" not in plan_of(got)


def test_quantities_follow_rules(spark):
    from pyspark.sql import functions as F

    from scoopline.functions.quantities import quantity_of_match_form

    # made-up hand-typed quantities
    cells = ["1 1/4", "-1/4", "- 1/4", "1+1/2", "x2", "2.5", "1/0", "hay", "mandar", "", "-1 1/2",
             "1d", "nan", "1e3", "tres", "1/2-", ".5", "7."]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(quantity_of_match_form(F.col("c"))).collect()]
    want = [1.25, -0.25, None, None, None, 2.5, None, None, None, None, -0.5,
            None, float("nan"), 1000.0, None, None, 0.5, 7.0]
    assert [normalize(v) for v in got] == [normalize(v) for v in want]


def test_fuzzy_agrees_with_difflib(spark):
    import random

    from scoopline.operators import catalog

    rnd = random.Random(7)
    keys = ["dulce de leche", "chocolate amargo", "frutilla", "banana split", "limon", "menta granizada",
            "crema americana", "tramontana", "sambayon con almendras", "kinotos al whisky"]
    tokens = set()
    for k in keys:
        for _ in range(6):
            t = list(k)
            op = rnd.choice(["cut", "add", "swap"])
            pos = rnd.randrange(len(t))
            if op == "cut":
                del t[pos]
            elif op == "add":
                t.insert(pos, rnd.choice("aeiou s"))
            else:
                t[pos] = rnd.choice("xyz")
            tokens.add("".join(t))
    tokens |= {"zzz", "choco", "dulce leche", "frutillas"}
    idx = spark.createDataFrame([(k,) for k in keys], "key string")
    toks = spark.createDataFrame([(t, t) for t in sorted(tokens)] + [("nickname", "frutila")],
                                 "token string, aliased string")
    got = {r.token: (r.key, r.similarity) for r in catalog.match_fuzzy(toks, idx, 0.88).collect()}
    want = {}
    for t in tokens:
        best = max(((ratio_py(k, t), k) for k in keys))
        if best[0] >= 0.88:
            want[t] = (best[1], best[0])
    want["nickname"] = ("frutilla", ratio_py("frutilla", "frutila"))
    assert got == want
    for r in catalog.fuzzy_match_audit(toks, idx, 0.88, block=3).collect():
        text = "frutila" if r.token == "nickname" else r.token
        second = max((ratio_py(k, text), k) for k in keys if k != r.key)
        assert (r.runner_up_similarity, r.runner_up) == second and r.margin == r.similarity - second[0]
