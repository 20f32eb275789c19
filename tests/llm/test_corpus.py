"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from servery.llm import components, decontamination, licences, line_dedup, mixing, near_duplicates, outliers
from servery.llm import quality_model, toxicity, url_filter
from servery.llm.text import plain_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in "ba do ke li mu na po ri su ta".split() for b in "ban der kon lim nor pas".split()]


def prose(rng, words):
    """Invented text: random words in sentences and lines."""
    out = []
    for k in range(words):
        out.append(rng.choice(VOCABULARY) + ("." if k % 9 == 8 else "") + ("\n" if k % 23 == 22 else " "))
    return "".join(out).strip()


def edited(rng, text, share):
    return " ".join(rng.choice(VOCABULARY) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 12, 60, 120, 200, 400, 3000)]
    copies = [edited(rng, base[i], s) for i in (3, 4, 5) for s in (0.01, 0.02, 0.04, 0.06, 0.1) for _ in range(3)]
    common = "A notice that stands in many of these texts"
    lines = [f"{prose(rng, 30)}\n  {common.upper() if k % 2 else common} \n{prose(rng, 9)}" for k in range(5)]
    odd = [None, "", " \n ", "one", "a b", "\n\n", "Ünïcödé ÉÉ\ttab", base[3], base[3], "x " * 500]
    return list(enumerate(base + copies + lines + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(1, 20)] + [(50, k) for k in range(51, 90)] + [(95, 95), (7, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert got == {k: v for k, v in want.items() if k != 95}


def near_duplicate_groups(texts):
    """Shingle sets and components of `texts`, from a comparison of all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return sets, smallest_reachable(sets, links)


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets, want = near_duplicate_groups(texts)
    got = near_duplicates.near_duplicates(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), c, i == c) for i, c in want.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_similar_pairs_are_found_in_a_large_family_of_one_template(spark):
    rng = random.Random(11)
    form = prose(rng, 600).split()

    def filled(choices):
        return " ".join(f"{w}{choices[k // 4]}" if k % 4 == 0 else w for k, w in enumerate(form))

    answers = [[rng.randrange(2) for _ in range(150)] for _ in range(300)]
    copies = [[1 - a[0], *a[1:]] for a in answers[:8]]
    texts = list(enumerate(map(filled, answers + copies)))
    _, want = near_duplicate_groups(texts)
    assert len(set(want.values())) == 300
    # With one band and every bucket counted as large, a small family is like one of many thousands.
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2, bands=1, rows=2, small=1)
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_repeated_lines_stay_in_the_largest_document_only(docs, texts, empty):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, text in texts:
        kept = [line for line in (text or "").split("\n") if stays(i, line)]
        assert (got[i].text or "") == "\n".join(kept)
        assert got[i].n_dropped == got[i].n_lines - len(kept)
    assert sum(r.n_dropped for r in got.values()) > 3
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_benchmark_passages_equal_all_windows_and_go(spark, docs, texts, empty):
    items = [(1, " ".join(texts[5][1].split()[50:75])), (2, "Balim"), (3, None), (4, "never seen words at all"), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = {i: decontamination.plain_words(t) for i, t in texts}
    for blocks in (10**9, 60):
        found = decontamination.find_benchmark_passages(docs, benchmark, block_bytes=blocks).collect()
        for r in found:
            hit, names, w = set(), set(), words[r.doc_id]
            for name, text in items:
                item = decontamination.plain_words(text)
                n = min(10, len(item))
                for s, k in itertools.product(range(len(item) - n + 1) if n and name else (), range(len(w) - n + 1)):
                    if w[k:k + n] == item[s:s + n]:
                        hit.update(range(k, k + n))
                        names.add(str(name))
            assert (r.found.words, r.found.hit_words, r.found["items"]) == (len(w), len(hit), sorted(names))
    clean = decontamination.decontaminate(docs, benchmark.where("item_id = 1"))
    assert clean.columns == docs.columns
    assert decontamination.find_benchmark_passages(clean, benchmark.where("item_id = 1")).where("found.hit_words > 0").count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("found.hit_words > 0").count() == 0
    assert decontamination.decontaminate(empty, benchmark).count() == 0


def test_quality_rule_counts_equal_direct_ones(docs, texts, empty):
    got = {r.doc_id: r for r in outliers.quality_rules(docs, min_group=10).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k:k + 5])].append(k)
        repeated = {p for v in places.values() if len(v) > 1 for k in v for p in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        assert tuple(got[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(repeated))
    assert outliers.quality_rules(empty).count() == 0


def test_outliers_are_rejected_and_ordinary_texts_stay(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(40, 300)), "en", "s", 0) for i in range(150)]
    rows += [(1000 + i, prose(rng, 80).replace(" ", "### "), "en", "s", 0) for i in range(10)]
    kept = {r.doc_id for r in outliers.quality_rules(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 148


def test_urls_are_judged_by_longest_rule_then_by_list(spark):
    urls = ["https://www.Example.com/en/1", "http://example.com/en/2", "http://a.net/es/x?q#f", "http://bad.org/p/?utm_source=a",
            "https://m.bad.org/p", "http://good.org/p", "http://x.com", None, "no scheme", "http://bad.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("http://bad.org/p",), (None,), ("http://bad.org/p",)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("net/es/", "block"),
                   3: (None, "block"), 4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
                   8: (None, "allow"), 9: (None, "block")}
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
    assert url_filter.judge_urls(pages, listed.limit(0)).where("listed").count() == 0


def test_other_spellings_of_a_spam_page_are_blocked_through_the_list(spark):
    # Made-up pages: only the first one's footer names its trade, and no address does.
    spam, plain = "<p>hi</p><footer class='x'>&copy; Lucky <b>Casino</b></footer>", "<p>A casino opened.</p><footer>News</footer>"
    rows = [(1, "http://a.org/p?utm_source=x", spam), (2, "https://www.a.org/p/", plain), (3, "http://a.org/q", plain),
            (4, "http://a.org/r", None), (5, None, spam), (6, "http://a.org/s", "casino, no footer")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    verdicts = lambda listed: [r.verdict for r in url_filter.judge_urls(pages, listed, rules=[("allow", "b.org", "/")]).orderBy("page_id").collect()]
    assert verdicts(url_filter.spam_urls(pages)) == ["block", "block", "allow", "allow", "allow", "allow"]
    assert verdicts(url_filter.spam_urls(pages.limit(0))) == ["allow"] * 6


def test_automaton_gives_the_longest_common_run_at_every_word():
    rng = random.Random(3)
    for _ in range(30):
        notices = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        runs = {tuple(n[i:j]) for n in notices for i in range(len(n)) for j in range(i + 1, len(n) + 1)}
        machine, state, length = licences.WordAutomaton(notices), 0, 0
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(60)]
        for i, word in enumerate(text):
            while state and word not in machine.next[state]:
                state = machine.link[state]
                length = machine.length[state]
            state, length = (machine.next[state][word], length + 1) if word in machine.next[state] else (0, 0)
            assert length == max((n for n in range(i + 2) if n and tuple(text[i + 1 - n:i + 1]) in runs), default=0)
            for number, end in machine.ends[state].items():
                assert notices[number][end - length:end] == text[i + 1 - length:i + 1]


def test_licence_phrases_and_edited_notices(spark):
    notice = licences.NOTICES["bsd"][0].replace("modification", "any change")
    rows = [(0, "The MIT  License. mit-license"), (1, notice), (2, None), (3, "a license of mit")]
    found = spark.createDataFrame(rows, "id int, text string").select("id", licences.find_licences("text").alias("f"))
    got = {r.id: (r.f.phrases, r.f.first_word, r.f.last_word, r.f.labels) for r in found.collect()}
    assert got == {0: (2, 1, 3, ["mit"]), 1: (0, None, None, ["bsd"]), 2: (0, None, None, []), 3: (0, None, None, [])}


def test_every_paragraph_of_a_notice_is_a_span_of_its_own(spark):
    paragraphs = [(label, text) for label, texts in licences.NOTICES.items() for text in texts]
    rows, want = [(0, "plain words only " * 20_000)], {0: []}
    for i, (label, text) in enumerate(paragraphs, 1):
        size = len(plain_words(text))
        rows.append((i, f"one two three {text} four five " + "filler " * 20 + text))
        want[i] = [(label, 3, 3 + size, 1.0), (label, 25 + size, 25 + 2 * size, 1.0)]
    docs = spark.createDataFrame(rows, "id int, text string")
    found = lambda **how: {r.id: r.f for r in docs.select("id", licences.find_licences("text", **how).alias("f")).collect()}
    assert {i: [tuple(s) for s in f.spans] for i, f in found().items()} == want
    assert all(f.spans == [] and f.labels == f.phrase_labels for f in found(notices={}).values())


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark, empty):
    rng = random.Random(4)
    insults = ["zzgrim", "zzgrimo", "qwerk"]  # made-up words that stand for insults

    def row(i):
        words = prose(rng, 60).split()
        for _ in range(3 * (i % 3 == 0)):
            words[rng.randrange(60)] = rng.choice(insults)
        return i, " ".join(words), i % 3 == 0

    rows = [row(i) for i in range(400)] + [(400, None, False)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 2], "doc_id long, toxic int")
    unseen = [(r.toxicity >= 0.5) == rows[r.doc_id][2] for r in toxicity.score_toxicity(docs, labels).collect() if r.doc_id % 2 == 0]
    assert np.mean(unseen) > 0.97
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_negated_and_quoted_insults_weigh_less():
    grammar = toxicity.ClauseGrammar({"idiot ": 4.0})
    plain, negated, quoted, aimed = (grammar.evidence(t)[0] for t in (
        "an idiot here", "not an idiot here", "she wrote idiot here", "you idiot"))
    assert negated < quoted < aimed and negated < plain < aimed


def test_quality_model_finds_junk_without_labels(spark, empty):
    rng = random.Random(6)
    junk = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: (t.split()[0] + " ") * 90]
    rows = [(i, junk[i % 3](t) if i % 5 == 0 else t) for i, t in ((i, prose(rng, 90)) for i in range(400))] + [(400, None)]
    scored = quality_model.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 5 != 0) for r in scored]) > 0.98
    assert quality_model.score_quality(empty).count() == 0


def test_mixture_stays_within_one_block_of_its_shares():
    weights = {"a": Fraction(5), "b": Fraction(3), "c": Fraction(1, 3)}
    order = mixing.fair_order({"a": 60, "b": 30, "c": 9, "d": 0}, weights | {"d": Fraction(1)})
    assert Counter(s for s, _, _ in order) == {"a": 60, "b": 30, "c": 9}
    seen, total = Counter(), sum(weights.values())
    for n, (source, k, phase) in enumerate(order, 1):
        assert k == seen[source]
        seen[source] += 1
        if phase == 0:
            assert all(abs(seen[s] - n * w / total) < 1 for s, w in weights.items())


def test_every_row_gets_one_position(docs, texts, empty):
    mixed = mixing.mix_sources(docs.union(docs), min_block=4).collect()
    assert sorted(r.position for r in mixed) == list(range(2 * len(texts)))
    assert mixing.mix_sources(empty).count() == 0


def test_near_duplicate_stage_with_null_and_repeated_ids(spark):
    rng = random.Random(12)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d + " end"), (0, d), (2, e), (None, e), (3, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(None, a), (None, b), (1, c), (0, d), (2, e), (3, None), (None, "")])


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing like it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[:5] == docs.columns and 0 < out.count() < docs.count()


def test_junk_in_a_small_table_is_found(spark):
    # Made-up texts of many rare sources: none has enough documents for a centre of its own.
    rng = random.Random(8)
    rows = [(k, prose(rng, 150), "en", f"s{k % 9}", 0) for k in range(40)]
    rows += [(100 + k, " ".join(rng.choice("#$%&|<>") * rng.randrange(3, 9) for _ in range(80)), "en", f"s{k}", 0) for k in range(5)]
    kept = {r.doc_id for r in outliers.quality_rules(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert not kept & set(range(100, 105)) and len(kept) >= 36


def test_quality_of_many_equal_texts(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'The same text stands in every row of this table.' text", "1 quality")
    scores = {round(r.quality, 6) for r in quality_model.score_quality(docs).select("quality").distinct().collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_word_table_stays_small_and_does_not_change_features():
    table, whole = quality_model.WordFeatures(64), quality_model.WordFeatures(64)
    whole.LIMIT = 10**9
    text = " ".join(f"Word{k}x" for k in range(60_000))
    assert (table.of(text) == whole.of(text)).all() and (table.of(text) == whole.of(text)).all()
    assert len(table) <= 50_000 and len(whole) == 60_000


def test_sources_of_weight_zero_come_last(spark):
    rows = [(k, "x", "en", "abc"[k % 3], 0) for k in range(300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 2, "b": 1, "c": 0}, min_block=5).collect()
    assert sorted(r.position for r in mixed) == list(range(300))
    assert max(r.position for r in mixed if r.source != "c") < min(r.position for r in mixed if r.source == "c")
    assert len(mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 0}).collect()) == 300
    with pytest.raises(ValueError):
        mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": -1})


def test_pairs_of_long_texts_are_compared_a_few_at_a_time():
    left, right = pa.array(["a b c d e f"] * 3000), pa.array(["a b c d e f", "a b c x y z"] * 1500)
    answers = list(near_duplicates.similar_texts(2, 80).func(iter([(left, right)])))
    assert max(map(len, answers)) <= 1000
    assert pa.concat_arrays(answers).to_pylist() == [True, False] * 1500
