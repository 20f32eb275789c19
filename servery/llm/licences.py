"""Licence notices in text: exact phrases, and longer notices with gaps or edits.

All notices are put into one suffix automaton over words. Streaming a text
through it tells, at every word, the longest run that also stands in some
notice. Long runs are chained in order into spans of the notice they come
from; a notice is present once enough of it is covered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.text import plain_words
from servery.sources.tables import table_path

# Phrases that name a licence by themselves, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences of the usual notices by label: grant, conditions and disclaimer, each found by itself.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited "
            "to the warranties of merchantability, fitness for a particular purpose and noninfringement"],
    "apache": ["Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an as is basis, without warranties or conditions of any kind, either express or implied"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
            "This program is distributed in the hope that it will be useful, but without any warranty; without even the "
            "implied warranty of merchantability or fitness for a particular purpose"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
            "This software is provided by the copyright holders and contributors as is and any express or implied "
            "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
            "particular purpose are disclaimed"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"],
    "all-rights-reserved": ["All rights reserved"],
}

FOUND = ("words long, phrases long, first_word long, last_word long, phrase_labels array<string>, "
         "labels array<string>, spans array<struct<label:string,start:long,stop:long,share:double>>, score double")


class WordAutomaton:
    """Suffix automaton of several word sequences; each state knows where its runs end in each of them."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for number, words in enumerate(sequences):
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].setdefault(number, at)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, at in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, at)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The target of a move, copied first if it also stands for longer runs."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new


class LicenceScanner:
    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]], min_run: int, gap: int):
        self.min_run, self.gap = min_run, gap
        self.phrases = [(plain_words(text), label) for text, label in phrases.items()]
        self.notices = [(plain_words(text), label) for label, texts in notices.items() for text in texts]
        self.automaton = WordAutomaton([words for words, _ in self.notices + self.phrases])
        self.by_last = defaultdict(list)
        for words, label in self.phrases:
            self.by_last[words[-1]].append((words, label))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrase places (start, label), and the runs (start, stop, state) that could not be made longer."""
        moves, link, size = self.automaton.next, self.automaton.link, self.automaton.length
        places, runs, state, length = [], [], 0, 0
        for i, word in enumerate(words):
            if word not in moves[state]:
                if length >= self.min_run:
                    runs.append((i - length, i, state))
                while state and word not in moves[state]:
                    state = link[state]
                    length = size[state]
                if word not in moves[state]:
                    continue
            state = moves[state][word]
            length += 1
            if length > 1 and word in self.by_last:
                places += [(i - len(p) + 1, label) for p, label in self.by_last[word]
                           if length >= len(p) and words[i - len(p) + 1:i + 1] == p]
        if length >= self.min_run:
            runs.append((len(words) - length, len(words), state))
        return places, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs that follow one notice: label, first word, word after the last, share of the notice covered."""
        done, chains = [], {}
        for start, stop, state in runs:
            for number, end in self.automaton.ends[state].items():
                if number >= len(self.notices):
                    continue
                begin = end - (stop - start)
                first, seen, reached, covered = chains.get(number, (start, start, begin, 0))
                if start - seen > self.gap or end <= reached:
                    done.append((number, first, seen, covered))
                    first, reached, covered = start, begin, 0
                chains[number] = first, stop, end, covered + end - max(begin, reached)
        done += [(number, first, seen, covered) for number, (first, seen, _, covered) in chains.items()]
        return [(self.notices[number][1], first, stop, covered / len(self.notices[number][0]))
                for number, first, stop, covered in done]


def licence_scan(phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]], min_share: float, min_run: int, gap: int):
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(phrases, notices, min_run, gap)
        for texts in batches:
            out = []
            for text in texts:
                words = plain_words(text)
                places, runs = scanner.scan(words)
                spans = scanner.spans(runs)
                covered = sorted({span for span in spans if span[3] >= min_share}, key=lambda span: (span[1:3], span[0]))
                named = {label for _, label in places}
                starts = [start for start, _ in places]
                out.append((len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(named),
                            sorted(named | {span[0] for span in covered}),
                            [dict(zip(("label", "start", "stop", "share"), span)) for span in covered],
                            1.0 if named else max((span[3] for span in spans), default=0.0)))
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan


def find_licences(text: Column | str, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
                  min_share: float = 0.75, min_run: int = 3, gap: int = 8) -> Column:
    """A column with what a text says about licences.

    words; phrases: places where a phrase's words stand in a row; first_word and
    last_word: the smallest and largest start of these, null if there are none;
    phrase_labels; labels: these and the labels of all notices covered to at
    least `min_share` by runs of `min_run` words or more with at most `gap`
    words between them; spans: where these notices stand, as label, first word,
    word after the last one and share covered; score: 1 with a phrase, else the
    largest share covered. Null and empty texts have no words, labels or spans
    and score 0. Repeated rows each get their own result, and very long texts are
    read word by word, with memory for their words and runs alone.
    """
    return licence_scan(phrases, notices, min_share, min_run, gap)(text)


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every one of `documents`."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = docs.select("doc_id", find_licences("text").alias("f"))
    return found.select("doc_id", F.col("f.words").alias("n_words"), F.col("f.phrases").alias("n_base"),
                        "f.first_word", "f.last_word", F.array_join("f.phrase_labels", ",").alias("base_labels"),
                        F.array_join("f.labels", ",").alias("labels"), "f.score")
