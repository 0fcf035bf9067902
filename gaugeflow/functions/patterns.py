"""Regular-expression dialect of the log-line grammars.

The grammars are written in the usual backtracking notation: ``\\s`` is Unicode white space,
``\\S`` its complement, ``\\d`` an ASCII digit, ``\\w`` a Unicode word character, ``.`` any
character but a newline and ``*?`` a lazy repeat. Spark evaluates patterns with
``java.util.regex``, whose defaults differ (ASCII-only ``\\s`` and ``\\w``, ``.`` also stops at
``\\r`` and other line ends), so :func:`java_pattern` rewrites the four class escapes into
explicit classes and turns on UNIX_LINES. Spark functions search rather than match, so
grammar patterns that must match at the first character get a leading ``^``.
"""

from __future__ import annotations

# White space as str.isspace() defines it: the Unicode White_Space set plus the four
# information separators U+001C..U+001F.
WHITE_SPACE_CHARS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Most characters are visible ASCII. Both classes settle those by one comparison, before the list.
SPACE = "[[^!-~]&&[" + WHITE_SPACE_CHARS + "]]"
NOT_SPACE = "[[!-~][^" + WHITE_SPACE_CHARS + "]]"
DIGIT = "[0-9]"
WORD = r"[\p{L}\p{N}_]"

_CLASS_ESCAPES = {"s": SPACE, "S": NOT_SPACE, "d": DIGIT, "w": WORD}


def java_pattern(pattern: str, anchored: bool = False) -> str:
    """Rewrite a grammar pattern for java.util.regex.

    ``anchored`` adds ``^`` so that Spark's search behaves like a match at the start.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append(_CLASS_ESCAPES.get(nxt, ch + nxt))
            i += 2
            continue
        out.append(ch)
        i += 1
    return "(?d)" + ("^" if anchored else "") + "".join(out)
