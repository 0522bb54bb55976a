"""A copy of the order database without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .people import People


def pseudonym(secret: str):
    """Column function that replaces a text by its keyed hash; null stays null.

    Equal texts get equal pseudonyms, and nobody can work them out from a known
    text without the secret. The hash runs in Python because a secret inside a
    SQL expression would show up in query plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash


def pseudonymize(people: People, tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The people and role tables and ``tables`` with a pseudonym for each dni.

    Columns named ``dni`` or ending in ``_dni`` hold such ids. In the person
    table the name becomes the pseudonym too; mail and birth date become null.
    """
    hide = pseudonym(secret)

    def copy(table: DataFrame) -> DataFrame:
        return table.withColumns({c: hide(c) for c in table.columns if c == "dni" or c.endswith("_dni")})

    person = copy(people.person)
    person = person.withColumns({"name": F.col("dni"), "mail": F.lit(None).cast("string"),
                                 "birth_date": F.lit(None).cast("date")})
    roles = {"employee": people.employee, "admin": people.admin, "provider": people.provider}
    return {"person": person} | {name: copy(table) for name, table in (roles | tables).items()}
