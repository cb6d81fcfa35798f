"""Licence scan: find licence wording given as templates.

A template is plain wording with two kinds of markup. Words between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and
``<<var;name=holder;words=1-8>>`` stands for any 1 to 8 words. Punctuation and
case don't count. Each template is compiled to an automaton over words; a text
matches where the automaton accepts consecutive words, so all mandatory wording
must stand there exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.text import words

# Short phrases that name a licence or reserve rights.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Usual notices, with their optional and replaceable regions.
NOTICES = {
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); '
                  "you may not use this file except in compliance with the License<<endOptional>>",
    "mit": "<<beginOptional>>Released under <<endOptional>>the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "<<beginOptional>>software and associated documentation files (the <<endOptional>>"
                 "<<var;name=work;words=1-3>>",
    "gpl-notice": "under the <<beginOptional>>terms of the <<endOptional>>GNU "
                  "<<beginOptional>>Lesser <<endOptional>><<beginOptional>>Affero <<endOptional>>"
                  "General Public License<<beginOptional>>, version <<var;name=version;words=1-2>><<endOptional>>",
    "cc-by-nc": "CC BY-NC<<beginOptional>> <<var;name=version;words=2-2>><<endOptional>>",
    "cc-by-sa": "CC BY-SA<<beginOptional>> <<var;name=version;words=2-2>><<endOptional>>",
    "copyright": "Copyright <<beginOptional>>(c) <<endOptional>><<var;name=holder;words=1-12>> All rights reserved",
}

MARKUP = re.compile(r"<<(.*?)>>", re.S)
MATCHES = "array<struct<label:string,first_word:bigint,end_word:bigint,mandatory:int>>"


class Template:
    """A word automaton: numbered states with moves by word, by any word, and free moves."""

    def __init__(self, label: str, markup: str):
        self.label, self.mandatory = label, 0
        self.by_word: list[dict[bytes, int]] = [{}]
        self.by_any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        opened: list[int] = []
        for k, part in enumerate(MARKUP.split(markup)):
            if k % 2 == 0:
                for word in words(part):
                    here = self._state()
                    self.by_word[here - 1][word] = here
                    self.mandatory += not opened
            elif part == "beginOptional":
                opened.append(self._last())
            elif part == "endOptional":
                self._skip(opened.pop())
            elif found := re.fullmatch(r"var;name=\w+;words=(\d+)-(\d+)", part):
                least, most = map(int, found.groups())
                exits = []
                for n in range(most):
                    if n >= least:
                        exits.append(self._last())
                    here = self._state()
                    self.by_any[here - 1] = here
                for state in exits:
                    self.free[state].append(self._last())
            else:
                raise ValueError(f"{label}: unknown markup {part!r}")
        if opened:
            raise ValueError(f"{label}: an optional region has no end")
        first = self._reach({0})
        if any(self.by_any[s] is not None for s in first) or self._last() in first:
            raise ValueError(f"{label}: a template must begin with wording")
        self.first = {w for s in first for w in self.by_word[s]}

    def _last(self) -> int:
        return len(self.free) - 1

    def _state(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.free.append([])
        return self._last()

    def _skip(self, start: int) -> None:
        self.free[start].append(self._last())

    def _reach(self, states: set[int]) -> set[int]:
        """The states and all that free moves lead to."""
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def end_of_match(self, text: list[bytes], start: int) -> int | None:
        """End of the longest accepted run of words that begins at ``start``."""
        states, end = self._reach({0}), None
        for at in range(start, len(text)):
            word = text[at]
            states = self._reach({n for s in states for n in (self.by_word[s].get(word), self.by_any[s])
                                  if n is not None})
            if not states:
                break
            if self._last() in states:
                end = at + 1
        return end


def find_matches(text: list[bytes], starts: Mapping[bytes, list[Template]]) -> list[dict]:
    """All matches in a text's words, by start; the longest for each template and start."""
    return [{"label": t.label, "first_word": at, "end_word": end, "mandatory": t.mandatory}
            for at, word in enumerate(text) if word in starts
            for t in starts[word] if (end := t.end_of_match(text, at)) is not None]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """Find licence wording in whole texts.

    Returns ``doc_id, n_words, matches``: for each match its label, first word,
    the word after its last, and how many words the template demands. One row
    for each row of ``docs``; null and empty texts have no words and no match.
    """
    compiled = [Template(k, v) for k, v in (templates or PHRASES | NOTICES).items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = defaultdict(list)
        for template in compiled:
            for word in template.first:
                starts[word].append(template)
        starts = dict(starts)
        match = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                    ("end_word", pa.int64()), ("mandatory", pa.int32())]))
        for batch in batches:
            counts, found = [], []
            for value in batch.column("text"):
                text = words(value.as_py())
                counts.append(len(text))
                found.append(find_matches(text, starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, match)],
                ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id bigint, n_words bigint, matches {MATCHES}")
