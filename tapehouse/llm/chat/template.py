"""A chat template that renders conversations as training text and parses them back losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    These markers, and the `reserved` ones used by other templates and tokenizers, are escaped in
    roles and texts by inserting a backslash after the first character, so `</s>` becomes `<\\/s>`.
    A marker that already looks escaped gets another backslash, which keeps escaping reversible.
    All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        start_chars = {"\\", *(control[:1] for control in self.controls)}
        for control in self.controls:
            prefix_matches = [
                other for other in self.controls if other.startswith(control)
            ]
            if (
                len(control) < 2
                or control[0] == "\\"
                or start_chars & set(control[1:])
                or prefix_matches[1:]
            ):
                raise ValueError(
                    f"The control string {control!r} could be mistaken for another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: str) -> str:
        return self._disguisable.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return self._disguisable.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as `(prefix, escaped text, suffix)`."""
        prefix = f"{self.turn_start}{self.escape(role)}{self.text_start}"
        return prefix, self.escape(text), self.turn_end

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into `(role, text)` pairs."""
        turns = []
        for turn in formatted.split(self.turn_start)[1:]:
            role, _, text = turn.removesuffix(self.turn_end).partition(self.text_start)
            turns.append((self.unescape(role), self.unescape(text)))
        return turns

    @cached_property
    def _disguisable(self) -> re.Pattern[str]:
        """A regex matching any control string with optional backslashes after its first character."""
        patterns = (
            rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
            for control in self.controls
        )
        return re.compile("|".join(patterns))
