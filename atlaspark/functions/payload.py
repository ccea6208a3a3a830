"""Column functions for raw JSON API responses.

A response is *usable* when its HTTP status is 2xx and its body is one
complete, strictly valid JSON array (white space around it allowed).  The
checks run in the JVM:

* ``from_json(body, 'array<string>')`` with strict options yields the raw
  JSON text of every element, and NULL for anything that is not an array
  (an object, HTML, truncated text);
* Spark's JSON reader ignores text after the first value, so completeness is
  checked separately: ``json_array_length('[' || body || ',0]')`` is 2 exactly
  when the body holds one JSON value and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject the JSON extensions Spark's reader accepts by default.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

CORRUPT_FIELD = "_corrupt_record"


def status_ok(status: Column) -> Column:
    """HTTP status 200 to 299 (NULL status is not ok)."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def one_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value (white space allowed).

    The reader ignores what follows a complete array.  Text behind the value
    shows with another element after it, a bracket in it without one.
    """
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce((followed == 2) & (alone == 1), F.lit(False))


def strict_one_value(text: Column) -> Column:
    """As :func:`one_value`, with strict JSON syntax throughout."""
    followed = F.concat(F.lit("["), text, F.lit(",0]"))
    return one_value(text) & F.coalesce(F.size(F.from_json(followed, "array<string>", STRICT_JSON)) == 2, F.lit(False))


def array_elements(body: Column) -> Column:
    """Raw JSON text of each element of an array body; NULL if the body is
    not one complete, strictly valid JSON array.  A JSON null element is a
    NULL entry; a JSON string element is its unquoted text."""
    elems = F.from_json(body, "array<string>", STRICT_JSON)
    return F.when(one_value(body), elems)


def usable(status: Column, body: Column) -> Column:
    """2xx status and a body that is one complete JSON array."""
    return status_ok(status) & array_elements(body).isNotNull()


def record_count(status: Column, body: Column) -> Column:
    """Number of elements of a usable body, else NULL (0 for ``[]``)."""
    return F.when(status_ok(status), F.size(array_elements(body)))


def quarantine_reason(status: Column, body: Column) -> Column:
    """First reason a response cannot yield records, or NULL if usable.

    ``no_response`` (no status), ``http_status`` (not 2xx), ``not_json``
    (NULL body or not one complete JSON value), ``not_array`` (valid JSON
    that is not an array).
    """
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(~status_ok(status), F.lit("http_status"))
        .when(body.isNull() | ~strict_one_value(body), F.lit("not_json"))
        .when(array_elements(body).isNull(), F.lit("not_array"))
    )


def is_json_object_text(text: Column) -> Column:
    """True when element text is a JSON object (Spark re-serialises element
    objects compactly, so the text starts with ``{``)."""
    return F.coalesce(text.startswith("{"), F.lit(False))


# A string element loses its quotes when a body is split, so that "12" and 12, or
# a quoted object and an object, would look alike.  Strings that begin like another
# JSON value therefore get a mark in front before the body is split.  A string that
# begins with marks already gets one more, so taking one away restores any text.
MARK = "\ue000"
OBJECT_START = (r"\{", r"\\u007[bB]")
VALUE_START = (r"[\[{tfn0-9-]", r"\\u(?:00[57][bB]|0074|0066|006[eE]|003[0-9]|002[dD])")


def mark_strings(body: Column, start: tuple[str, str] = VALUE_START) -> Column:
    """Mark the strings in JSON text that begin with ``start`` (plain and escaped form)."""
    plain, escaped = start
    opening = rf'(?<!\\)"(?={MARK}|\\u[eE]000|{plain}|{escaped})'
    return F.regexp_replace(body, opening, f'"{MARK}')


def unmark_strings(text: Column, start: tuple[str, str] = VALUE_START) -> Column:
    """Undo :func:`mark_strings` on the text of an element."""
    return F.when(text.contains(MARK), F.regexp_replace(text, rf'(?<!\\)"{MARK}(?={MARK}|{start[0]})', '"')).otherwise(text)


def object_elements(body: Column) -> Column:
    """As :func:`array_elements`, with NULL for every element that isn't an object."""
    may_quote = body.contains('"{') | body.contains(MARK) | F.regexp_like(body, F.lit(r'"\\u(?:007[bB]|[eE]000)'))
    marked = F.when(may_quote, mark_strings(body, OBJECT_START)).otherwise(body)
    return F.transform(array_elements(marked), lambda e: F.when(is_json_object_text(e), unmark_strings(e, OBJECT_START)))


def json_object_line(line: Column) -> Column:
    """True when a line holds exactly one JSON object and nothing else."""
    return one_value(line) & F.coalesce(
        F.regexp_like(line, F.lit(r"^[ \t\r\n]*\{")), F.lit(False)
    )


def blank(text: Column) -> Column:
    """True for empty text or text of white space only."""
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*$")), F.lit(False))


def quote_json_string(text: Column) -> Column:
    """JSON string literal for ``text`` (escapes quotes, backslashes, controls)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)
