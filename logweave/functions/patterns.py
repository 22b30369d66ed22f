"""Regular expressions that define the log formats.

All patterns run in the JVM (``rlike``, ``regexp_extract``, ``regexp_replace``).
``(?U)`` makes ``\\w``, ``\\d``, ``\\s`` and ``\\b`` Unicode-aware, and ``(?s)`` lets
``.`` cross a stray carriage return or U+2028 inside a line, as log text may hold them.
"""

# Flags prepended to every pattern of this module and to user rule patterns.
JVM_FLAGS = "(?Us)"

# Header of a CI controller log event, for example
# "2025-09-03 04:05:06.123+0000 [id=17]<TAB>SEVERE<TAB>ci.flow.Exec#resume: text".
# Groups: 1 timestamp text, 2 thread id, 3 level, 4 logger, 5 method, 6 message.
HEADER_PATTERN = (
    JVM_FLAGS
    + r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})"
    + r"\s+\[id=(\d+)\]"
    + r"\s+([A-Z]+)"
    + r"\s+([^#\s:]+)"
    + r"(?:#(\w+))?"
    + r":\s?(.*)$"
)

# A syslog record, for example
# "2025-09-03T04:05:06.123456+00:00 ctl-00003 dockerd[812]: text".
# Groups: 1 date, 2 time with fraction, 3 offset, 4 system (greedy, up to the
# last "[digits]: " or "[]: "), 5 message.
SYSLOG_PATTERN = (
    JVM_FLAGS
    + r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}\.\d+)([+-]\d\d:\d\d) (.*\[\d*\]): (.*)$"
)

# The start of any dated syslog line, kernel lines and lines without a year included.
# Groups: 1 timestamp text, 2 program, 3 process id, 4 message.
SYSLOG_HEADER_PATTERN = (
    JVM_FLAGS
    + r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)|[A-Z][a-z]{2} [ \d]\d \d\d:\d\d:\d\d)"
    + r" \S+ ([^\s\[:]+)(?:\[(\d*)\])?:\s?(.*)$"
)

# Leading throwable type at the start of the first stack-trace line:
# the longest prefix of word characters, dots and dollars that ends in
# Exception, Error or Throwable plus optional digits.
THROWABLE_PATTERN = JVM_FLAGS + r"^([\w.$]+(?:Exception|Error|Throwable)\d*)"

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
WHITE_CHARS = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))
NON_BLANK_PATTERN = JVM_FLAGS + r"[^\s\x1c-\x1f]"
TOKEN_PATTERN = JVM_FLAGS + r"[^\s\x1c-\x1f]+"

# Variable masks for template mining, applied in this order; each pair is
# (pattern, placeholder). The path mask uses possessive quantifiers so that a
# path of thousands of segments cannot exhaust the regex engine's stack; it
# matches exactly what "(/[\w.\-]+)+" matches. A mask that starts at a word
# boundary looks for its first character before it tests the boundary, which costs more.
MASKS = [
    (r"https?://[^\s:]+", "<URL>"),
    (r"(?:/[\w.\-]++)++", "<PATH>"),
    (r"(?=\d)\b(?:\d{1,3}\.){3}\d{1,3}\b", "<IP>"),
    (r"#\d+", "<#NUM>"),
    (r"(?=0)\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r"(?=\d)\b\d+\b", "<NUM>"),
]

# Levels that make an active event fatal.
FATAL_LEVELS = ["SEVERE", "FATAL", "ERROR"]
