"""The operators' rules on small inputs, without Spark."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from riskbook.llm import licenses, packing, quality, toxicity
from riskbook.llm.exact_topk import best_in_blocks
from riskbook.llm.hashing import shingle_hashes, word_hashes
from riskbook.llm.near_dedup import prob_minhash
from riskbook.llm.page_text import main_text, page_lines, shared_lines, with_neighbours
from riskbook.llm.sampled_pieces import PieceSampler

ODD_TEXTS = ["", " ", "a", " a  b ", "\n\n x\t", "▁x ▁", "日本語 😀 zz", "x" * 3000, "It's 12²!", "é́ İ Σας"]


def test_word_hashes_follow_words_not_places():
    hashes, offsets = word_hashes(["a bc", "", "bc\n a", "  "])
    assert offsets.tolist() == [0, 2, 2, 4, 4]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and hashes[0] != hashes[1]


def test_signatures_agree_as_often_as_texts_are_similar():
    words = [f"w{i}" for i in range(400)]
    edited = [*words[:360], *(f"v{i}" for i in range(40))]
    shingles, offsets = shingle_hashes(*word_hashes([" ".join(words), " ".join(edited), " ".join(words)]), 5)
    a, b, c = prob_minhash(shingles, offsets, 2000)
    sets = [set(shingles[i:j].tolist()) for i, j in zip(offsets, offsets[1:], strict=False)]
    assert (a == c).all()
    assert abs((a == b).mean() - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.05


def test_sequences_hold_every_piece_once_and_waste_under_one_percent():
    draws = random.Random(5)
    counts = Counter(draws.randint(1, 64) for _ in range(3000))
    runs = packing.fill_sequences(counts, 64)
    placed, spans = Counter(), {}
    for length, _, ranks, first, each, offset in runs:
        placed[length] += ranks
        for k in range(ranks // each):
            spans.setdefault(first + k, []).append((offset, offset + each * length))
    assert placed == counts
    for own in spans.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(own, own[1:], strict=False))
    assert len(spans) * 64 <= 1.01 * sum(n * c for n, c in counts.items())


def test_known_words_give_the_tokenizers_ids():
    encode = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*ODD_TEXTS, "they're don't <|endoftext|> 3.14", "ÀÉ ﬁ ſ ß ª"]
    assert encode(texts) == encode._encode(texts) == encode(texts)


def test_frequent_words_stay_known_while_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    encode, learned = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), Counter()
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda words: learned.update(words) or learn(words))
    letters = "abcdefghijklmnopqrstuvwxyz"
    for a in letters:
        texts = [f"the river {a}{b}x" for b in letters]
        assert encode(texts) == encode._encode(texts)
        assert len(encode.known) + len(encode.older) <= 2 * (50 + 28)
    assert learned["the"] == learned["river"] == 1


def test_sampled_pieces_decode_to_the_text_and_repeat():
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    keys = np.arange(len(ODD_TEXTS), dtype=np.uint64)
    pieces = sampler.encode(ODD_TEXTS, keys)
    assert [sampler.decode(p) for p in pieces] == ODD_TEXTS
    assert [p.tolist() for p in sampler.encode(ODD_TEXTS, keys)] == [p.tolist() for p in pieces]
    ways = {tuple(p) for p in sampler.encode(["unbelievable"] * 300, np.arange(300, dtype=np.uint64))}
    assert len(ways) > 1


def test_blocks_find_the_best_scores_with_ties_to_smaller_ids():
    draws = np.random.default_rng(3)
    matrix = draws.integers(-3, 4, (1500, 6))
    ids = draws.permutation(1500)
    for query_id, found, scores in best_in_blocks(ids, matrix, ids[:20], matrix[:20], 7):
        own = matrix[np.flatnonzero(ids == query_id)[0]]
        ranked = sorted((-int(v @ own), int(i)) for v, i in zip(matrix, ids, strict=True) if i != query_id)[:7]
        assert [(-int(s), int(i)) for s, i in zip(scores, found, strict=True)] == ranked


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    draws = random.Random(2)
    for _ in range(500):
        a, b = ([draws.choice("abcd") for _ in range(draws.randrange(12))] for _ in range(2))
        found = sorted(shared_lines(a, b))
        rest = iter(b)
        assert len(found) == longest(a, b) and all(a[i] in rest for i in found)


def test_pages_keep_articles_and_lose_what_neighbours_share():
    page = ("<nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>T &amp; U</h1>"
            "<p>One<br>two  <b>bold</b></article><section class='comments'><p>First!</p></section><footer>x</footer>")
    assert main_text(page_lines(page), [page_lines(page)]) == "T & U\nOne\ntwo bold"
    plain = ["<div>Site</div><p>Own words %d</p><div>All rights</div>" % i for i in (1, 2)]
    assert main_text(page_lines(plain[0]), [page_lines(plain[1])]) == "Own words 1"
    assert main_text(page_lines(""), []) == ""


@pytest.mark.parametrize("page", [
    "<head><title>T</title></head><body class='has-sidebar'><article>Own</article><div class='sidebar'>x</div></body>",
    "<body><article class='post comments-open'>Own</article></body>",
    "<html><head><title>T</title><body><article>Own</article></body>",
    "<div class='related-layout'><article>Own</article></div><div class='comments'><article>First!</article></div>",
    "<div class='comments'><article>First!</article></div><main id='search'><p>Own</p></main>",
])
def test_names_and_missing_ends_hide_no_article(page):
    assert main_text(page_lines(page), []) == "Own"


def test_articles_keep_passages_that_neighbours_quote():
    pages = [page_lines(f"<div>Site</div><main><p>A quoted passage</p><p>Own words {i}</p></main>") for i in range(3)]
    assert main_text(pages[1], [pages[0], pages[2]]) == "A quoted passage\nOwn words 1"


@pytest.mark.parametrize("sizes", [(), (1,), (2, 1), (3, 5, 2)])
def test_pages_meet_the_nearest_two_of_their_site(sizes):
    pages = [(site, i) for site, size in enumerate(sizes) for i in range(size)]
    found = list(with_neighbours(pages))
    assert [page for page, _ in found] == pages
    for (site, i), near in found:
        start = max(0, min(i - 1, sizes[site] - 3))
        assert near == [(site, j) for j in range(start, min(start + 3, sizes[site])) if j != i]


LICENCE_TEXTS = {
    "MIT": """MIT License

        Copyright (c) 2020 Some One

        Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.""",
    "BSD-3-Clause": """ * Redistribution and use in source and binary forms, with or without
         * modification, are permitted provided that the following conditions are met:
         *
         * 1. Redistributions of source code must retain the above copyright notice, this
         *    list of conditions and the following disclaimer.
         * 2. Redistributions in binary form must reproduce the above copyright notice,
         *    this list of conditions and the following disclaimer in the documentation
         *    and/or other materials provided with the distribution.
         * 3. Neither the name of Some Company nor the names of its contributors may be
         *    used to endorse or promote products derived from this software without
         *    specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": """# This program is free software; you can redistribute it and/or
        # modify it under the terms of the GNU General Public License
        # as published by the Free Software Foundation; either version 2
        # of the License, or (at your option) any later version.
        #
        # This program is distributed in the hope that it will be useful,
        # but WITHOUT ANY WARRANTY; without even the implied warranty of
        # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
        # GNU General Public License for more details.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at

            http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and
        limitations under the License.""",
    "MIT OR Apache-2.0": "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main() {}",
}


@pytest.mark.parametrize("licence", LICENCE_TEXTS)
def test_whole_notices_give_one_licence(licence):
    found = licenses.find_licenses(LICENCE_TEXTS[licence])
    assert [name for name, _, _ in found] == [licence]


def test_licences_need_their_sentences_in_order():
    grant, warranty = licenses.SENTENCES["gpl-grant"], licenses.SENTENCES["gpl-warranty"]
    text = f"Some words\nReleased under the MIT license.\n\n{grant.replace(' under', chr(10) + 'under')} {warranty}"
    assert [name for name, _, _ in licenses.find_licenses(text)] == ["MIT", "GPL-3.0-or-later"]
    start, end = licenses.find_licenses(text)[0][1:]
    assert text[start:end] == "Released under the MIT license."
    assert licenses.find_licenses(warranty) == licenses.find_licenses("no license here") == []


def test_toxicity_counts_inflected_words_in_long_texts():
    # Made-up insults and neutral words.
    draws = random.Random(1)
    neutral = ["".join(draws.choices("aeiorstn", k=draws.randint(2, 8))) for _ in range(400)]

    def text(insult, n):
        words = draws.choices(neutral, k=n)
        if insult:
            words[n // 2] = insult
        return " ".join(words)

    insults = [f"{stem}{end}" for stem in ("zwukk", "plomgh") for end in ("y", "er", "ing", "ish", "ard")]
    texts = [text(i % 2 and draws.choice(insults), draws.randint(20, 400)) for i in range(600)]
    model = toxicity.fit(texts, np.arange(600) % 2)
    held_out = model.scores([text("zwukkful", 300), text("", 300), "", text("plomghed", 30)])
    assert (held_out >= 0.5).tolist()[::3] == [True, True] and held_out[1] < 0.5


def test_quality_model_trusts_detectors_and_keeps_prose():
    good = "The river runs past the old mill and the quiet town. " + " ".join(f"Word{i} follows here." for i in range(30))
    noisy = " ".join(f"word{i}%%%$" for i in range(60))
    patterns = quality.votes([good, noisy, "short", ""])
    chance = quality.label_model(patterns, np.array([900.0, 100, 50, 5]))
    assert chance[0] > 0.5 > chance[1] and chance[2] > 0.5
    model = quality.fit([good, noisy] * 20, np.tile(chance[:2], 20))
    scores = model.scores([good, noisy, ""])
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5
