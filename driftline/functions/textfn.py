"""String helpers: key-value parsing, white space, escapes and HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (ASCII blanks, line breaks, no-break and ideographic spaces) as a Java regex class.
WHITE_SPACE = r"[\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def kv_map(payload: Column) -> Column:
    """Parse ``k=v&k=v`` text into a map.

    Tokens are split on ``&``; trailing ``=`` are stripped; a token must split
    on ``=`` into one or two parts with a non-empty key (``a=x=y`` is dropped).
    A repeated key keeps its last token, and only then are keys with an empty
    value dropped, so ``a=1&a=`` leaves ``a`` absent.  No trimming or decoding.
    Only a line that repeats a key has its tokens folded, newest first; most lines do not.
    """
    def entries(stripped):
        parts = F.transform(F.split(payload, "&"), lambda t: F.split(stripped(t), "="))
        kept = F.filter(parts, lambda p: (F.size(p) <= 2) & (F.get(p, 0) != F.lit("")))
        return F.reverse(F.transform(
            kept, lambda p: F.struct(F.get(p, 0).alias("key"), F.coalesce(F.get(p, 1), F.lit("")).alias("value"))))

    def newest(found):
        empty = F.array().cast("array<struct<key:string,value:string>>")
        folded = F.aggregate(found, empty, lambda acc, e: F.when(F.exists(acc, lambda x: x["key"] == e["key"]), acc)
                             .otherwise(F.concat(acc, F.array(e))))
        return F.when(F.size(F.array_distinct(found["key"])) == F.size(found), found).otherwise(folded)

    # In a regular expression, ``$`` also stands before a final line break.
    found = (F.when(payload.rlike(r"[\n\r\u0085\u2028\u2029]"), entries(lambda t: F.regexp_replace(t, "=+$", "")))
             .otherwise(entries(lambda t: F.rtrim(t, F.lit("=")))))
    last = F.get(F.transform(F.array(found), newest), 0)
    return F.map_from_entries(F.filter(last, lambda e: e["value"] != F.lit("")))


def is_plain_kv(payload: Column) -> Column:
    """Whether every token of ``k=v&k=v`` text has exactly one ``=`` with text on both sides, as in nearly all lines."""
    return payload.rlike(r"^(?:[^=&]++=[^=&]++(?:&|\z))++\z")


def plain_field(payload: Column, key: str) -> Column:
    """What :func:`kv_map` holds for ``key``, cut straight out of a plain payload that has a ``&`` put before it."""
    mark = F.lit(f"&{key}=")
    return F.when(F.contains(payload, mark), F.substring_index(F.substring_index(payload, f"&{key}=", -1), "&", 1))


def field(fields: Column, key: str) -> Column:
    """A parsed field, null when absent."""
    return F.try_element_at(fields, F.lit(key))


def strip_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | (F.regexp_replace(text, WHITE_SPACE, "") == F.lit(""))


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` so log text can sit inside HTML."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def braced_detail(line: Column) -> Column:
    """The text from the first ``{`` to the last ``}``, both included; null when absent."""
    return F.when(line.rlike(r"\{[\s\S]*\}"), F.regexp_extract(line, r"(\{[\s\S]*\})", 1))


def fold_full_width(text: Column) -> Column:
    """U+FF01..U+FF5E become U+0021..U+007E and U+3000 becomes a space."""
    src = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
    dst = "".join(chr(c) for c in range(0x21, 0x7F)) + " "
    return F.translate(text, src, dst)


_ESCAPE_TOKEN = (r"(\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
                 r"|\\u[0-9a-fA-F]{4}|\\[ntr]|[\s\S])")


def decode_escapes(text: Column) -> Column:
    """Decode literal ``\\uXXXX`` escapes (a surrogate pair gives one character) and ``\\n \\t \\r``.

    Half of a surrogate pair is no character, so its escape stays as text."""
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 1)

    def one(t):
        hexes = F.regexp_replace(t, r"\\u", "")
        return (F.when(t == F.lit("\\n"), F.lit("\n")).when(t == F.lit("\\t"), F.lit("\t"))
                .when(t == F.lit("\\r"), F.lit("\r"))
                .when(t.rlike(r"^\\u[dD][89a-fA-F][0-9a-fA-F]{2}$"), t)
                .when(t.startswith("\\u") & (F.length(t) >= 6), F.decode(F.unhex(hexes), "UTF-16BE"))
                .otherwise(t))

    return F.when(text.isNotNull(), F.array_join(F.transform(tokens, one), ""))


def han_characters(text: Column) -> Column:
    """Characters in U+4E00..U+9FA5 only."""
    return F.regexp_extract_all(text, F.lit("([一-龥])"), 1)
