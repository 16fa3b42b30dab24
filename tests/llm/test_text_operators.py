"""The text operators against plain-Python statements of what they compute, and on held-out rows."""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from lurescope.llm import balancing, graded_quality, histogram_sort, language_model, perplexity_rules, personal_data, toxicity
from lurescope.llm.bottom_k import SIZE, bottom_k, containment, distinct_shingles, merge, resemblance, shingle_hashes, with_edited_neighbour
from lurescope.llm.piece_encoding import PieceEncoder
from lurescope.llm.simhash import near_duplicate_groups, fingerprint, link_fingerprints

WORDS = "the of and to in mail link host page sign read note form list date name file text line word".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def discounts(counts):
    n = [sum(c == k for c in counts) for k in range(5)]
    if not all(n[1:]):
        return [0, 0.5, 1, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    found = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
    return [0] + [d if 0 < d < k + 1 else 0.5 * (k + 1) for k, d in enumerate(found)]


def test_language_model_equals_kneser_ney_by_definition(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(40)]
    pairs = Counter(p for t in texts for p in zip(["<s>", *t.split()], [*t.split(), "</s>"]))
    follows, context, after = Counter(v for _, v in pairs), Counter(), defaultdict(Counter)
    for (u, v), c in pairs.items():
        context[u] += c
        after[u][min(c, 3)] += 1
    high, low = discounts(pairs.values()), discounts(follows.values())

    def lower(v):
        left = sum(low[min(c, 3)] for c in follows.values()) / len(pairs) / (len(follows) + 1)
        return (follows[v] - low[min(follows[v], 3)]) / len(pairs) + left

    def probability(u, v):
        if not context[u]:
            return lower(v)
        left = sum(high[k] * n for k, n in after[u].items())
        return (pairs[u, v] - high[min(pairs[u, v], 3)] + left * lower(v)) / context[u]

    assert sum(probability("mail", v) for v in [*follows, "unseen"]) == pytest.approx(1)
    trained = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    new = ["the Mail of unseen things", "", *texts[:5]]
    model = language_model.fit_language_model(trained, shards=5)
    scored = language_model.score_texts(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model)
    seen = Counter(w for t in texts for w in [*t.split(), "</s>"])
    for r in scored.collect():
        words = [*new[r["doc_id"]].lower().split(), "</s>"]
        assert r["score"] == pytest.approx(sum(math.log10(probability(u, v)) for u, v in zip(["<s>", *words], words)))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in words))
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))


def test_quality_rules_count_and_reject_what_does_not_read_like_the_language(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80), "en") for i in range(60)]
    rows += [(100, " ".join("".join(rng.choices("#%$xqz&", k=6)) for _ in range(60)), "en"), (101, "a b c\na b c\n \n d|", "en")]
    found = {r["doc_id"]: r for r in perplexity_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["kept"] for i in range(60) if not found[i]["base_failed"])
    assert not found[100]["kept"] and not found[100]["base_failed"]
    counts = [found[101][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
    assert counts == [7, 8, 1, 1, 6, True]


def test_quality_rules_reject_separators_that_recur_in_the_collection(spark):
    # Made-up texts, some with bars between words.
    rng = random.Random(5)
    good = [" ".join("".join(rng.choices(["th", "er", "on", "an", "re", "in", "at"], k=rng.randint(1, 4))) for _ in range(150)) for _ in range(200)]
    texts = good + [t.replace(" ", " | ") for t in good[:40]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in perplexity_rules.apply_quality_rules(docs).collect() if r["kept"]}
    assert max(kept) < 200 and len(kept) >= 196


PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    def checked(kind, found):
        digits = re.sub("[^0-9]", "", found)
        twice = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(digits[::-1]))
        return [True, kind == 1 and all(int(x) < 256 for x in found.split(".")), 16 <= len(digits) <= 19 and sum(map(int, twice)) % 10 == 0, 8 <= len(digits) <= 15][kind]

    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if checked(k, m[0])]


def test_strict_personal_data_equals_plain_patterns():
    # Made-up fragments of addresses and numbers; the card number is a public test number.
    parts = ["a", "b.", "@", "c", "2.", "+1", " ", "-", "(", ")", "1234", "4111 1111 1111 1111", "..", "é", "255.", "10.0.0.1"]
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert personal_data.strict_spans(text) == plain_spans(text), text


def test_long_runs_of_digits_take_no_longer_than_other_text():
    start = time.process_time()
    for text in ("7" * 1_000_000, "7." * 500_000, "7-" * 500_000, "+7 " * 300_000):
        personal_data.loose_spans(text, personal_data.strict_spans(text))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("at", ["(at)", "[at]", " (at) ", " [ at ] ", " ( at ) ", "( at]"])
def test_spelt_out_addresses_are_candidates(at):
    # Made-up addresses.
    for address in (f"jo{at}example.com", f"jo{at}example [ dot ] com"):
        assert personal_data.loose_spans(f"to {address}, please", []) == [(0, 3, 3 + len(address))]


def test_context_discovers_and_masks_what_strict_patterns_miss(spark):
    # Made-up phone numbers.
    rows = [(i, f"please call +1 (437) 555-{i:04d} now") for i in range(20)] + [(50, "please call (437) 555-0777 now"), (51, "order 437 555 0777 was sent")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[50] == [(3, 12, 26)] and found[51] == [] and found[0] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == masked[50] == "please call [PHONE] now" and masked[51] == rows[-1][1]


def test_context_with_few_seeds_counts_and_stray_seeds_do_not(spark):
    # Made-up phone and order numbers.
    rows = [(i, f"please call {'+1 ' if i < 40 else ''}(437) 555-{i:04d} now") for i in range(200)]
    rows += [(1000 + i, f"your order {'+1 ' if i < 3 else ''}(920) 555-{i:04d} shipped") for i in range(200)]
    rows += [(2000 + i, f"part (811) 555-{i:04d} fits") for i in range(20)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect() if r["found"]} == set(range(40, 200))


def test_shards_hold_equal_bytes_though_one_text_fills_a_third(spark):
    rng = random.Random(4)
    rows = [(i, "the same text" * 3 if i % 3 == 0 else prose(rng, rng.randint(0, 30))) for i in range(3000)]
    found = histogram_sort.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        assert r["size"] == len(r["text"].encode()) + 16
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(found) == 3000 and len(sizes) == 7
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_bottom_k_estimates_and_merges(spark):
    rng = random.Random(5)
    common, a, b = ([f"w{rng.random()}" for _ in range(n)] for n in (600, 200, 400))
    rows = [(" ".join(common + a), " ".join(common + b), " ".join(common), "short text")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    df = df.select(*[bottom_k(shingle_hashes(df[c])).alias(c) for c in df.columns])
    r = df.select(
        resemblance("a", "b").alias("ab"), containment("c", "a").alias("ca"), distinct_shingles("a").alias("n"), resemblance("a", "a").alias("aa"),
        resemblance("a", "d").alias("ad"), distinct_shingles("d").alias("short"), (merge("a", "c") == merge("c", "a")).alias("same"), merge("a", "b").alias("m"),
    ).first()
    assert abs(r["ab"] - 596 / 1200) < 0.15 and r["ca"] > 0.85 and abs(r["n"] - 796) < 250
    assert (r["aa"], r["ad"], r["short"], r["same"], len(r["m"])) == (1, 0, 1, True, SIZE)


def test_edited_copies_end_in_the_next_document(spark):
    rng = random.Random(6)
    rows = [(i * 7 % 101, prose(rng, rng.randint(0, 40))) for i in range(101)]
    texts = dict(rows)
    found = with_edited_neighbour(spark.createDataFrame(rows, "doc_id long, text string"), blocks=6).collect()
    assert len(found) == 101
    for r in found:
        own, following = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % 101]
        assert r["edited"] == own[: len(own) - len(own) // 4] + following[: len(own) // 4]


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    base = [prose(rng, 150).split() for _ in range(12)]
    rows = []
    for i in range(240):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    marks = {i: fingerprint(t.encode().split()) for i, t in rows}
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(label[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == label
    assert 12 <= len(set(label.values())) < 240


def test_fingerprints_three_bits_apart_do_not_link(spark):
    values = spark.createDataFrame([(0,), (0b11,), (0b111111,), (-(1 << 63) | 0b111100000,)], "simhash long")
    edges = {frozenset(r) for r in link_fingerprints(values).collect()}
    assert edges == {frozenset((0, 3))}


def test_fingerprints_link_alike_in_sparse_and_crowded_cells(spark):
    rng = random.Random(12)
    signed = {v - (1 << 64) if v >> 63 else v for size in (1, 2, 5, 400) for _ in range(3) for centre in [rng.getrandbits(64)]
              for v in (centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(size))}
    near = {v: {w for w in signed if ((v ^ w) & (1 << 64) - 1).bit_count() <= 2} for v in signed}
    links = defaultdict(set)
    for a, b in link_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash long")).collect():
        links[a].add(b)
        links[b].add(a)

    def groups(neighbours):
        found, left = set(), set(signed)
        while left:
            group, new = set(), {min(left)}
            while new:
                group |= new
                new = set().union(*(neighbours[v] for v in new)) - group
            left -= group
            found.add(frozenset(group))
        return found

    assert groups(links) == groups(near)


def test_toxicity_is_learnt_from_documents_and_located_in_sentences(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        sentences = [prose(rng, 8) + "." for _ in range(rng.randint(2, 12))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences)), f"you {rng.choice(['zorgling', 'blarfous'])} {prose(rng, 4)}.")  # made-up insults
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learnt = spark.createDataFrame(labels[:400], "doc_id long, toxic int")
    for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, learnt)).collect():
        assert (r["score"] >= 0.3) == (r["doc_id"] % 4 == 0)
        text = rows[r["doc_id"]][1]
        assert all(re.search("zorgling|blarfous", text[s["start"] : s["end"]]) for s in r["offending"])


def test_grades_are_ordered_and_hold_on_new_documents(spark):
    rng = random.Random(9)
    spoil = [lambda w: w.upper() + "!!", lambda w: w + "%" if rng.random() < 0.5 else w, lambda w: w]
    rows = [(i, " ".join(map(spoil[i % 3], prose(rng, 60).split()))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = graded_quality.fit_grades(docs, spark.createDataFrame([(i, i % 3) for i in range(400)], "doc_id long, grade int"))
    assert model.thresholds == sorted(model.thresholds)
    found = [r for r in graded_quality.score_grades(docs, model).collect() if r["doc_id"] >= 400]
    assert all(r["at_least"][0] >= r["at_least"][1] for r in found)
    assert sum(round(r["expected_grade"]) == r["doc_id"] % 3 for r in found) >= 0.95 * len(found)


def test_targets_share_all_words_below_the_cap():
    assert balancing.share_targets({None: 100, "a": 10, "b": 100}) == {"a": 30.0, "b": 120.0, None: 60.0}


def test_mix_meets_its_targets_in_whole_copies(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, int(rng.paretovariate(1.2) * 5) % 400), ["a", "b", "c", None][min(i % 8, 3)]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = balancing.mix_sources(docs, balancing.share_targets).collect()
    taken, target = Counter(), {}
    for r in found:
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert sorted(found) == sorted(balancing.mix_sources(docs.repartition(3), balancing.share_targets).collect())


def test_encoding_equals_the_library():
    own = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    parts = ["the", "ing", " ", "  ", "tion", "ab", "er", "An", "\n", "\t", "://", "...", "0000", "é", "é", "가", "😀", "▁", "<s>", "<0x0A>", "​"]
    rng = random.Random(11)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        ids = own.model.encode(text, add_bos=True, add_eos=True)
        encoded = own.encode(text)
        assert [int.from_bytes(encoded[i : i + 4], "little") for i in range(0, len(encoded), 4)] == ids, text
        assert own.decode(encoded) == own.model.decode(ids)


def test_repeated_words_and_characters_are_counted_from_numbers():
    from lurescope.llm.perplexity_rules import _distinct, _repeated_words

    rng = np.random.default_rng(3)
    for size in [*range(8), 60, 300]:
        words = rng.integers(0, 4 if size < 9 else 12, size).astype(np.int32)
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert _repeated_words(words) == len(covered)
        values, places = _distinct(words.astype(np.uint64) << np.uint64(60))
        assert (values[places] == words.astype(np.uint64) << np.uint64(60)).all() and (np.diff(values) > 0).all()
