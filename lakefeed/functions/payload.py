"""Column expressions that turn raw message payloads into JSON values.

Every function here returns a Spark ``Column`` built from built-in
expressions, so decoding stays inside whole-stage code generation and never
leaves the JVM.  Payloads are parsed once into a ``variant``: unlike
``from_json`` into a string map, a variant keeps unquoted decimals digit for
digit (``12345678901234567890.123`` stays as written instead of going through
a double).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON's four white-space characters: space, tab, carriage return, line feed.
JSON_WHITESPACE = " \t\r\n"


# Numbers that a variant would turn into doubles: with an exponent, or longer than its decimals.
_EXPONENT = r"(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?[eE][+-]?[0-9]++"
_INEXACT = rf"(?<![0-9.eE+-])(-?(?:{_EXPONENT}|(?:0|[1-9][0-9]*+)(?<=[0-9]{{39}})|(?=[0-9.]{{40}})(?:0|[1-9][0-9]*+)\.[0-9]++))(?![0-9.eE+-])"
# Such a number with all that precedes it, back to the number before it; strings are passed over whole.
_NEXT_INEXACT = rf'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-]++|(?!{_INEXACT})[0-9-])*+){_INEXACT}'
# Cheap to look for, and in every text that has such a number: a digit before an exponent, or after very many others.
_SUSPECT = r"[0-9](?:[eE][-+0-9]|(?<=[0-9.]{39}))"


def exact_numbers(text: Column) -> Column:
    """The JSON text with numbers that a variant can't hold digit for digit turned into strings.

    Few texts have any; only those are gone through.
    """
    return F.when(text.rlike(_SUSPECT) & text.rlike(_INEXACT), F.regexp_replace(text, _NEXT_INEXACT, '$1"$3"')).otherwise(text)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session's JSON parser take objects that name a key twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as a string, byte for byte (not yet validated)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def readable_payload(value: Column | str = "value") -> Column:
    """The payload decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(payload_text(value))


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only JSON white space."""
    # Trimming reads the whole text; a look at its first character settles nearly all.
    return F.when(text.startswith("{"), False).otherwise(F.length(F.btrim(text, F.lit(JSON_WHITESPACE))) == 0)


def json_document(text: Column) -> Column:
    """The text parsed as JSON, for :func:`is_document` and :func:`document_field`.

    Null when the text is not valid UTF-8, is not JSON, or does not start and
    end like an object.  Surrounding white space is allowed.  The variant
    parser stops after the first value; read inside a list, a second value or
    other text after the object shows as more than one element or as an error.
    The document stays that list: taking the object out would copy it.

    Only functions that Spark compiles are used here; one that it interprets,
    such as ``transform``, would slow down all that is selected with it.
    """
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    opened = F.when(text.startswith("{"), True).otherwise(trimmed.startswith("{"))
    closed = F.when(text.endswith("}"), True).otherwise(trimmed.endswith("}"))
    shaped = F.is_valid_utf8(text) & opened & closed
    return F.when(shaped, F.try_parse_json(F.concat(F.lit("["), exact_numbers(text), F.lit("]"))))


def is_document(document: Column) -> Column:
    """Whether a :func:`json_document` is one JSON object and nothing else.

    The document is read twice: make it a column of its own first.
    """
    return document.isNotNull() & F.try_variant_get(document, "$[1]", "variant").isNull()


def document_field(document: Column, path: str, sql_type: str = "variant") -> Column:
    """A field of a :func:`json_document` (``source.db`` for one inside another); null if it is absent or can't be ``sql_type``.

    As text, strings stay as they are, numbers are their literal, objects and
    lists compact JSON, and JSON null is null; the same holds for the values of
    a ``map<string,string>``.
    """
    return F.try_variant_get(document, f"$[0].{path}", sql_type)


def json_object(text: Column) -> Column:
    """The text parsed as one JSON object, as a ``map<string,variant>``; null if it is anything else."""
    document = json_document(text)
    return F.when(is_document(document), F.try_variant_get(document, "$[0]", "map<string,variant>"))


def variant_kind(v: Column) -> Column:
    """Upper-case type name of a variant value: STRING, BIGINT, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def typed_scalar(v: Column, kind: str, sql_type: str) -> Column:
    """The value cast to ``sql_type`` only when its JSON type is ``kind``.

    ``kind`` is the variant type name (``STRING``, ``BIGINT``, ``BOOLEAN``).
    A value of any other JSON type gives null, so a mistyped field never turns
    into a guess (the string ``"48"`` is not the integer 48).
    """
    return F.when(variant_kind(v) == F.lit(kind), v.cast(sql_type))
