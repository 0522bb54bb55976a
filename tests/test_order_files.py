import datetime as dt

from scoopline.sources import order_files as of

# Order files made up for the tests.
FILES = {
    "plain.csv": b"Producto,CATEGORIA,cant,fecha,sucursal\r\n Frutilla ,Sabores,2.9,2024-03-05,Centro\r\n\r\n"
                 b"\"Crema, dulce\",Sabores,x,5/3/2024 18:30,\r\nLimon,Sabores,-1,31/2/2024,Centro\r\n",
    "sums.csv": b"item,nombre,pozo,salon\nFrutilla,otra,1.5,1.5\nLimon,,a,\n",
}


def _records(spark):
    files = [(name, bytearray(content)) for name, content in FILES.items()]
    return of.scan_aliased_orders(spark.createDataFrame(files, "source string, content binary"))


def test_headers_meet_by_alias_and_values_are_trimmed(spark):
    got = {(r.source, r.line_no): (r["product"], r.category, r.branch, r.has_quantity) for r in _records(spark).collect()}
    assert got == {
        ("plain.csv", 1): ("Frutilla", "Sabores", "Centro", True),
        ("plain.csv", 2): ("Crema, dulce", "Sabores", "", True),
        ("plain.csv", 3): ("Limon", "Sabores", "Centro", True),
        ("sums.csv", 1): ("Frutilla", "", "", False),
        ("sums.csv", 2): ("Limon", "", "", False),
    }


def test_quantities_are_whole_and_summed_without_a_quantity_column(spark):
    got = {(r.source, r.line_no): (r.qty, r.kept) for r in of.line_quantities(_records(spark)).collect()}
    assert got == {("plain.csv", 1): (2, True), ("plain.csv", 2): (0, False), ("plain.csv", 3): (-1, False),
                   ("sums.csv", 1): (2, True), ("sums.csv", 2): (0, False)}


def test_dates_take_the_first_format_that_fits(spark):
    values = ["2024-03-05 07:08:09", "2024-03-05", "5/3/2024", "05/03/2024 18:30", "31/2/2024", "soon"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in rows.select(of.parse_order_date(rows.v)).collect()]
    day = dt.datetime(2024, 3, 5)
    assert got == [day.replace(hour=7, minute=8, second=9), day, day, day.replace(hour=18, minute=30), None, None]
