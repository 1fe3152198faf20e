"""Chat templates: the control strings that delimit conversation turns, and how to escape them."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Opening and closing turn markers for the standard roles.
_TURN_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the layout of a conversation and which parts contribute to the training loss.

    A conversation starts with `begin`, and each turn is wrapped in the two `markers` for its role.
    Custom roles (those not in `markers`) use the three `named` markers: before the role name,
    before the text and after the text. The loss covers the texts of `trained_roles`, plus their
    closing markers if `train_on_closer` is set.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_TURN_MARKERS.copy)
    named: tuple[str, str, str] = "[ROLE]", "[/ROLE]", "[/TURN]"
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closer: bool = True
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        openers = [
            self.begin,
            *self.named[:2],
            *(opener for opener, _ in self.markers.values()),
        ]
        closers = {self.named[2], *(closer for _, closer in self.markers.values())}
        if len(set(openers) - closers) < len(openers):
            raise ValueError("Only closers may share a control string")
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "The escape must be one character, and fit into every control string"
            )

    @property
    def controls(self) -> list[str]:
        """The distinct control strings, ordered by reserved id."""
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return list(dict.fromkeys([self.begin, *role_markers, *self.named]))

    def escaped(self, text: Column | str, extra_controls: Sequence[str] = ()) -> Column:
        """Escape the control strings and `extra_controls` in `text`.

        The escape character is inserted after the first character of every occurrence, including
        overlapping ones, so none is left intact. Existing escape characters are doubled.
        """
        pattern = "|".join(
            map(re.escape, [self.escape, *self.controls, *extra_controls])
        )
        return regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column | str) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")
