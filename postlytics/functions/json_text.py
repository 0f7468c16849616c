"""Strict parsing of text that should be exactly one JSON object.

Spark's parser stops at the end of the first value and accepts what follows.
The text is therefore parsed as the middle one of three list elements.  The outer
two hold a hash of the text, so text that closes the list and opens another
cannot pass for a whole object: it would have to contain its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_record"
_MARK = "hash of payload"


def parse_object(text: Column, members: str) -> Column:
    """The parse of ``text``; see ``is_object`` and ``object_of``.

    ``members`` is a DDL list; a member of type ``variant`` keeps its JSON
    type, for ``string_member``.
    """
    schema = f"objects array<struct<{members}, `{_MARK}`: long>>, {CORRUPT_FIELD} string"
    options = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}
    mark = F.concat(F.lit(f'{{"{_MARK}":'), F.xxhash64(text).cast("string"), F.lit("}"))
    return F.from_json(F.concat(F.lit('{"objects":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")), schema, options)


def object_of(parsed: Column) -> Column:
    return F.get(parsed["objects"], F.lit(1))


def is_object(parsed: Column) -> Column:
    """Whether the text was one JSON object whose members fit their types."""
    objects = parsed["objects"]
    framed = (F.size(objects) == 3) & (F.get(objects, F.lit(0))[_MARK] == F.get(objects, F.lit(2))[_MARK])
    whole = parsed[CORRUPT_FIELD].isNull() & framed & object_of(parsed).isNotNull()
    return F.coalesce(whole, F.lit(False))


def string_member(member: Column) -> Column:
    """A variant member's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def integer_member(member: Column) -> Column:
    """A variant member's value if it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "long"))
