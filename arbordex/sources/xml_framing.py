"""Split a possibly malformed XML file into its top-level elements.

A single forward scan inspects only tags and leaves validation to the parser. An element normally
ends at its own end tag. If its tags never balance, it is treated as truncated where the next
top-level element starts. Tags inside a *section* (a comment, CDATA or a processing instruction)
start a new element only if the section itself is truncated, regardless of whether the enclosing
element is well-formed.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from arbordex.sources.backlog import Backlog

DELETION_TAG = "DeleteCitation"
BOOK_TAG = "BookRecord"

_COMMENT = b"<!--"
_CDATA = b"<![CDATA["
_INSTRUCTION = b"<?"
_CLOSING_DELIMITERS = {_COMMENT: rb"-->", _CDATA: rb"\]\]>", _INSTRUCTION: rb"\?>"}
_NAME_CHARACTER = rb"[\w.:\x80-\xff-]"
_TAG_REST = rb"""(?:(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>)?"""
_CONTENT = re.compile(rb"<!DOCTYPE[^\[>]*(?:\[.*?\])?\s*>|\S", re.DOTALL)
_NO_LIMIT = float("inf")


class _MarkupToken(NamedTuple):
    """A tag or section. A section is named by its opening delimiter and spans both delimiters."""

    kind: str  # 'start', 'end', 'empty', 'section', 'unclosed' (section) or 'broken' (tag)
    name: bytes | None
    start: int
    end: int


def frame_elements(blocks: Iterable[bytes], record_tag: str) -> Iterator[bytes]:
    """Yield all top-level elements, even malformed ones. Blocks must be split only before a `<`."""
    with Backlog(blocks) as text:
        yield from _Scanner(
            text, {tag.encode() for tag in (record_tag, DELETION_TAG, BOOK_TAG)}
        )


def _tag_pattern(names: Iterable[bytes] | None = None) -> bytes:
    """Build a regex matching a complete or truncated tag, optionally restricted to `names`."""
    name_pattern = (
        b"|".join(map(re.escape, sorted(names))) if names else _NAME_CHARACTER + b"*"
    )
    return b"(/?)(%b)(?!%b)%b" % (name_pattern, _NAME_CHARACTER, _TAG_REST)


def _markup_pattern(names: Iterable[bytes] | None = None) -> re.Pattern[bytes]:
    return re.compile(rb"<(?:!--|!\[CDATA\[|\?|%b)" % _tag_pattern(names))


_ANY_MARKUP = _markup_pattern()


class _Scanner:
    def __init__(self, text: Backlog, top_level_names: set[bytes]):
        self._text = text
        self._top_names = top_level_names
        self._top_tags = re.compile(b"<" + _tag_pattern(top_level_names))
        self._root: bytes | None = None
        self._patterns: dict[bytes | None, re.Pattern[bytes]] = {}
        # Cache lookahead results to avoid rescanning the remaining input for each syntax error.
        self._unbalanced: set[int] = set()
        self._next_closers: dict[bytes, tuple[int, float, int | None]] = {}

    def __iter__(self) -> Iterator[bytes]:
        position, is_first = 0, True
        while result := self._text.search(_CONTENT, position):
            start, match = result
            self._text.release(start)
            if len(match[0]) > 1:
                position = start + len(match[0])
                continue
            token = next(self._marks(_ANY_MARKUP, start, start + 1), None)
            token = token or _MarkupToken("broken", None, start, start + 1)
            position = token.end
            if token.kind == "end" or (
                token.kind == "section" and token.name != _CDATA
            ):
                continue
            if (
                is_first
                and token.kind in ("start", "empty")
                and token.name not in self._top_names
            ):
                self._root = token.name
            else:
                position = (
                    token.end if token.kind == "empty" else self._element_end(token)
                )
                yield self._text.read(start, position).rstrip()
            is_first = False

    def _element_end(self, first_token: _MarkupToken) -> int:
        if first_token.name not in self._patterns:
            names = filter(None, {*self._top_names, first_token.name, self._root})
            self._patterns[first_token.name] = _markup_pattern(list(names))
        balanced_end = None
        for token in self._marks(self._patterns[first_token.name], first_token.end):
            if token.kind in ("section", "unclosed"):
                if (offset := self._cut_within(token, first_token.start)) is not None:
                    return offset
            elif balanced_end:
                if token.end == balanced_end:
                    return token.end
            elif token.kind != "end":
                if not (balanced_end := self._balanced_end(first_token.start)):
                    return token.start
            elif token.name in (first_token.name, self._root):
                return token.end if token.name == first_token.name else token.start
        return self._text.end

    def _cut_within(self, section: _MarkupToken, element_start: int) -> int | None:
        """Return the next element's offset in a truncated section, or None if its tags are text.

        A truncated section appears to extend to a closing delimiter in a later element. In that
        case the later element starts inside the section, has its own markup there, and is still
        open at the delimiter.
        """
        limit = _NO_LIMIT if section.kind == "unclosed" else section.end
        offset, open_tags = None, []
        for token in self._marks(self._top_tags, section.start + 1, limit):
            if token.kind == "end":
                del open_tags[-1:]
                continue
            offset = offset or token.start
            if section.kind == "unclosed":
                return offset
            if token.kind == "start":
                open_tags.append(token)
        if (
            offset
            and section.name == _COMMENT
            and self._text.search(re.compile(_COMMENT), offset, limit)
        ):
            return offset
        starts = [token.start for token in open_tags if self._has_content(token, limit)]
        if starts and (
            not self._balanced_end(element_start)
            or any(map(self._balanced_end, starts))
        ):
            return offset
        return None

    def _has_content(self, tag: _MarkupToken, limit: float) -> bool:
        next_token = next(self._marks(_ANY_MARKUP, tag.end, limit), None)
        return next_token is not None and next_token.name not in self._top_names

    def _balanced_end(self, start: int) -> int | None:
        """Return the end offset of the element at `start`, or None if its tags are unbalanced."""
        if start in self._unbalanced:
            return None
        open_tags: list[_MarkupToken] = []
        for token in self._marks(_ANY_MARKUP, start):
            if token.kind == "start":
                open_tags.append(token)
            elif token.kind == "end" and open_tags and open_tags[-1].name == token.name:
                open_tags.pop()
                if not open_tags:
                    return token.end
            elif token.kind not in ("empty", "section"):
                break
            if not open_tags or open_tags[0].start != start:
                return None
        self._unbalanced.update(
            tag.start for tag in open_tags if tag.name in self._top_names
        )
        return None

    def _marks(
        self, pattern: re.Pattern[bytes], position: int, limit: float = _NO_LIMIT
    ) -> Iterator[_MarkupToken]:
        """Yield the markup tokens matching `pattern`, skipping the content of closed sections."""
        while result := self._text.search(pattern, position, limit):
            start, match = result
            markup = match[0]
            is_end_tag = match[1]
            name = match[2]
            position = start + len(markup)
            if name is None:
                end = self._section_end(markup, position)
                kind = "section" if end else "unclosed"
                name = markup
                position = end or position
            elif is_end_tag:
                kind = "end"
            elif name and markup.endswith(b">"):
                kind = "empty" if markup.endswith(b"/>") else "start"
            else:
                kind = "broken"
            yield _MarkupToken(kind, name, start, position)

    def _section_end(self, open_delimiter: bytes, position: int) -> int | None:
        search_start, match_start, end = self._next_closers.get(
            open_delimiter, (0, -1, None)
        )
        if not search_start <= position <= match_start:
            result = self._text.search(
                re.compile(_CLOSING_DELIMITERS[open_delimiter]), position
            )
            match_start, match = result or (_NO_LIMIT, None)
            end = match and match_start + len(match[0])
            self._next_closers[open_delimiter] = position, match_start, end
        return end
