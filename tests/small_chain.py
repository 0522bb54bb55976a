"""A chain of a few branches, made up for the tests, in which nearly every rule is broken once."""

import datetime as dt

SCHEMAS = {
    "branches": "branch_id long, name string, street string, number int, floor string, unit string, locality string, "
                "postcode string, file_key string",
    "catalog_groups": "kind string, line_no int, name string",
    "catalog_products": "line_no int, id_text string, name string, family string, category string",
    "name_aliases": "alias string, target string",
    "section_rules": "section string, priority int, pattern string, replacement string",
    "roster": "line_no long, dni string, full_name string, birth_date date, mail string, branch_ref string, "
              "active boolean, role string, is_manager boolean",
    "sheet_files": "source string, received_at timestamp_ntz, content binary",
    "order_files": "source string, received_at timestamp_ntz, content binary",
    "order_headers": "order_id long, state string, issued_at timestamp_ntz, branch_id long, issuer_dni string, "
                     "admin_dni string, source string",
    "order_lines": "order_id long, product_id long, quantity int",
    "deliveries": "order_id long, provider_dni string, receiver_dni string, received_at timestamp_ntz",
    "order_changes": "seq long, order_id long, kind string, new_state string, set_admin boolean, admin_dni string, "
                     "provider_dni string, receiver_dni string, ts timestamp_ntz",
    "file_changes": "seq long, source string, kind string, new_state string, set_admin boolean, admin_dni string, "
                    "provider_dni string, receiver_dni string, ts timestamp_ntz",
}

SHEET = """Pedido;;fecha 05/03/2024;
Producto;pozo;salon;mandar
VAINILLA;1;2;3
frutila;;1;2 1/2
Tacita diet:;;;
vaini;1;1;1
desconocido;1;1;1
"""


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour)


def _text(*lines: str) -> bytearray:
    return bytearray("\r\n".join(lines).encode())


def _update(seq, order, state=None, admin=None):
    return seq, order, "update", state, admin is not None, admin, None, None, day(9, seq)


def _delivery(seq, order, receiver):
    return seq, order, "Delivery ", None, False, None, "6", receiver, day(9, seq)


ROWS = {
    "branches": [
        (1, "Norte", "A", 10, None, None, "Salta", "1", "norte"), (2, "Sur", "B", 5, None, None, "Jujuy", "2", "sur"),
        (3, "Sur", "B", 5, "", None, "Jujuy", "2", None), (4, "Este", "C", 0, None, None, "Metan", "3", None),
        (7, "Casa Central", "D", None, None, None, "Oran", "4", None)],
    "catalog_groups": [
        ("category", 1, "Helados"), ("category", 2, "Helados"), ("category", 3, "Tortas "), ("category", 4, None),
        ("family", 1, "Crema"), ("family", 2, "Fruta")],
    "catalog_products": [
        (1, "10", "Vainilla", "Crema", "Helados"), (2, " 11 ", "Frutilla", "Fruta", "Helados"),
        (3, "12", "Vainilla", "Crema", "Helados"), (4, "10", "Otra", None, "Helados"),
        (5, "13", "Selva", "Rara", "Tortas"), (6, "14", "Salsa", None, "tortas"), (7, "s/n", "Nada", None, "Helados")],
    "name_aliases": [("frutila", "frutilla")],
    "section_rules": [("diet", 1, "^vaini$", "vainilla")],
    "roster": [
        (1, "1", "Ana", None, "m1", "1", True, "empleado", True),
        (2, "2", "Beto", None, "m2", "2", True, "empleado", False),
        (3, "3", "Caro", None, "m3", "7", True, "administrador", None),
        (4, "4", "Dani", None, "m1", "1", True, "empleado", None),
        (5, "5", "Eva", None, None, "1", True, "administrador", None),
        (6, "6", "Fede", None, None, " 7", True, "proveedor", None),
        (7, "1", "Ana", None, "m1", "2", True, "empleado", True),
        (8, "3", "Caro", None, "m3", "1", True, "empleado", False),
        (9, "8", "Gus", None, None, "99", True, "empleado", None),
        (10, "9", None, None, None, "1", True, "empleado", None),
        (11, "1.1", "Hugo", None, None, "2", False, "empleado", True)],
    "sheet_files": [
        ("norte_9.csv", day(5), bytearray(SHEET.encode())), ("norte_9.csv", day(4), _text("vainilla,1,1,1")),
        ("wide.csv", day(5), _text("a,b", "a,b,c", "")), ("void.csv", day(5), bytearray())],
    "order_files": [
        ("norte_1.csv", day(6), _text("producto,cantidad,categoria,familia,fecha", "Vainilla,3,Helados,Crema,2/3/2025",
                                      "Frutilla,x,Helados,,", "vainilla,2,helados,,", "Nada,1,Helados,,")),
        ("b.csv", day(6), _text("item,qty,cat,sucursal", "Vainilla,1,Helados,JUJUY")),
        ("c.csv", day(6), _text("item,qty,cat", "Frutilla,2,Helados", "frutilla ,1,Helados", "Selva,4,Tortas"))],
    "order_headers": [
        (1, "emitido", day(1), 1, "1", None, "x.csv"), (2, "aprobado", day(1), 1, "1", "3", "x.csv"),
        (3, "entregado", day(1), 1, "2", "3", None), (4, "cancelado", day(1), 2, "1.1", None, None),
        (5, "aprobado", day(1), 2, "1.1", "5", None), (6, "entregado", day(1), 4, "1", None, None)],
    "order_lines": [(1, 10, 2), (2, 11, 3), (4, 10, 1), (99, 10, 1), (1, 999, 1), (5, 13, 0)],
    "deliveries": [
        (2, "6", "1", day(3)), (2, "6", "1", day(4)), (2, "6", "2", day(2)), (1, "6", "1", day(3)),
        (5, "6", "2", day(3)), (5, "6", "2", day(3)), (4, "6", "2", day(3)), (77, "6", "1", day(3)), (2, "6", "1.1", day(1))],
    "order_changes": [
        _update(1, 1, admin="3"), _delivery(2, 1, "1"), _update(3, 1, "cancelado"), _update(1, 1, admin="3"),
        _update(4, 2, "emitido"), _update(5, 77, "aprobado")],
    "file_changes": [
        _update(1, "norte_1.csv", admin="3"), _delivery(2, "norte_1.csv", "1"), _update(3, "norte_1.csv", "cancelado"),
        _update(1, "norte_1.csv", admin="3"), _update(4, "c.csv", "cancelado", "3"), _delivery(5, "c.csv", "1"),
        _update(6, "zzz.csv", admin="3"), _update(7, "b.csv", admin="3")],
}


def write_small_chain(spark, folder: str) -> None:
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
