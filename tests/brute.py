"""The event pipeline on plain lists, for comparing the jobs with it on small data.

A file's header lines are found first and its lines are cut between them; every
field of an event is then read from its own cut.
"""

import re
from datetime import datetime

HEADER = re.compile(
    r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})\s+\[id=(\d+)\]\s+([A-Z]+)\s+([^#\s:]+)(?:#(\w+))?:\s?(.*)$"
)
LEADING_TYPE = re.compile(r"\s*([\w.$]+(?:Exception|Error|Throwable)\d*)")
#: What each placeholder stands for, in the order of replacement.
PLACEHOLDERS = {
    "<URL>": r"https?://[^\s:]+",
    "<PATH>": r"(/[\w.\-]+)+",
    "<IP>": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "<#NUM>": r"#\d+",
    "<HEX>": r"\b0x[0-9a-fA-F]+\b",
    "<NUM>": r"\b\d+\b",
}


def instant(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f%z")
    except ValueError:
        return None


def masked(text):
    for placeholder, pattern in PLACEHOLDERS.items():
        text = re.sub(pattern, placeholder, text)
    return text


def holds(rule, ev, level):
    """Whether all conditions that the rule sets are met; null and empty ones are not set."""
    searched = {"logger_regex": "logger", "message_regex": "message", "stack_regex": "stack_trace"}
    return (
        (rule.get("level") or level) == level
        and (rule.get("template_id") is None or rule["template_id"] == ev.get("template_id"))
        and all(re.search(rule.get(name) or "", ev.get(field) or "") for name, field in searched.items())
    )


def apply_rules(ev, rules):
    """(level, tags, ignored) of an event after rules in ascending rule_no."""
    level, acted = ev["level"], []
    for rule in rules:
        if holds(rule, ev, level):
            action = rule.get("action") or "ignore"
            acted.append((action, rule.get("tag")))
            level = (action == "set_level" and rule.get("set_level")) or level
    return level, [tag for action, tag in acted if action == "tag" and tag], any(action == "ignore" for action, _ in acted)
