"""Text operators against brute force, the tokenizer library and held-out rows; all texts are made up."""

import os
import random

import pytest

from wageline.llm import decontamination, language, near_texts, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, band string, id int"


def frame(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", "x", 1) for i, t, lang in rows], SCHEMA)


def distance_inside(item, text):
    """Least edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def edited(rnd, text, n):
    for _ in range(n):
        at = rnd.randrange(len(text))
        text = rnd.choice([text[:at] + text[at + 1:], text[:at] + "q" + text[at:], text[:at] + "z" + text[at + 1:]])
    return text


def test_closest_is_the_edit_distance():
    rnd = random.Random(5)
    for _ in range(300):
        item = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 80)))
        text = "".join(rnd.choice("abc") for _ in range(rnd.randint(0, 60)))
        edits, _ = decontamination.closest(decontamination.letter_masks(item), len(item), text)
        assert edits == distance_inside(item, text)


def test_items_are_found_up_to_the_budget(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8)))
    items = [(n, " ".join(word() for _ in range(15))) for n in range(12)] + [(90, "tiny"), (91, None), (92, "")]
    documents = []
    for n in range(120):
        item = rnd.choice(items[:12])[1]
        inside = edited(rnd, item, rnd.choice([0, 2, 5, 8, 12])) if n % 3 else ""
        documents.append((n, f"{word()} {word()}\n{inside} {word()}", None))
    documents += [(500, None, None), (501, "", None), (502, " TINY ", None), (503, "a tiny bit", None)]
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in
             decontamination.find_items(frame(spark, documents), benchmark, block_bytes=600).collect()}
    expected = {(502, 90): 0}
    for doc_id, text, _ in documents[:120]:
        for item_id, item in items[:12]:
            edits = distance_inside(item, decontamination.normalise(text))
            if edits <= int(decontamination.ERROR_RATE * len(item)):
                expected[doc_id, item_id] = edits
    assert len(expected) > 30 and found == expected
    kept = decontamination.without_items(frame(spark, documents), benchmark)
    assert kept.columns == frame(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in documents} - {d for d, _ in expected}


def test_empty_tables(spark):
    none = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(none, benchmark).count() == 0
    assert near_texts.similar_documents(none).count() == 0
    assert near_texts.one_of_each(none).count() == 0
    model = language.learn_languages(none)
    assert language.identify(frame(spark, [(1, "word", "en")]), model).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(frame(spark, [(1, "word", "en")]),
                                   toxicity.learn_toxicity(none, labels)).first().predicted == 0


def test_phrases_are_longest_matches():
    model = language.LanguageModel((("a", "abracadabra abba"), ("b", "banana band")))
    for text in ("", "abba", "banana cabs", "x" * 30, "dab" * 900):
        symbols, _ = model.encode(text)
        counts = model.phrases([symbols])[0]
        for column, (_, sample) in enumerate(model.samples):
            held = bytes(model.encode(sample)[0])
            total = 0
            for at in range(0, len(symbols), language.ROW_CHARS):
                rest = bytes(symbols[at:at + language.ROW_CHARS])
                while rest:
                    n = 1
                    while n < len(rest) and rest[:n + 1] in held:
                        n += 1
                    rest = rest[n:]
                    total += 1
            assert counts[column] == total


def test_language_of_texts_not_learned_from(spark):
    words = {"en": "the of and thing with other", "de": "der und nicht über schön ist", "el": "και το είναι για"}
    rnd = random.Random(4)
    rows = [(n, " ".join(rnd.choice(words[lang].split()) for _ in range(12)), lang)
            for n, lang in enumerate(sorted(words) * 30)]
    model = language.learn_languages(frame(spark, [r for r in rows if r[0] % 4] + [(None, "x", "en"), (7, "y", None)]))
    odd = [(900, None, "en"), (901, "12 -- 7", "en"), (902, "съешь ещё этих мягких булок", None), (903, "the", "en")]
    found = {r.doc_id: r for r in language.identify(frame(spark, rows + odd + odd[-1:]), model).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows if n % 4 == 0)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    kept = {r.doc_id for r in language.in_known_language(frame(spark, rows + odd), model).collect()}
    assert kept == {r[0] for r in rows} | {903}
    # Made-up words of known pairs of letters, in no language; and a text mostly in one.
    junk = " ".join("".join(rnd.choice(["th", "he", "nd", "wi", "in", "ot", "er"]) for _ in range(4)) for _ in range(30))
    mixed = " ".join(["the thing with other and of"] * 20 + [junk[:200]])
    assert model.classify([junk])[2][0] > language.MIN_PHRASE_CHARS
    assert [r.doc_id for r in language.in_known_language(frame(spark, [(1, junk, "en"), (2, mixed, "en")]), model).collect()] == [2]


def test_token_counts_are_the_librarys(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", " \n", "\t", "é", "</s>", ".", "▁", "　", "中", "\x00", "🙂"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 40))) for _ in range(800)] + [None, "ab " * 9000]
    rows = frame(spark, [(n, t, None) for n, t in enumerate(texts)])
    found = {r.doc_id: r for r in token_counts.count_tokens(rows, path).collect()}
    for n, text in enumerate(texts):
        assert found[n].n_tokens == len(model.encode(text or ""))
        assert found[n].n_bytes == len((text or "").encode()) and found[n].over_limit == (found[n].n_tokens > 4096)


def test_string_kernel_is_the_sum_over_subsequences():
    from itertools import combinations
    def by_definition(a, b):
        total = 0.0
        for i in combinations(range(len(a)), toxicity.ORDER):
            for j in combinations(range(len(b)), toxicity.ORDER):
                spans = i[-1] - i[0] + 1, j[-1] - j[0] + 1
                if max(spans) <= toxicity.SPAN and all(a[x] == b[y] for x, y in zip(i, j)):
                    total += toxicity.DECAY ** sum(spans)
        return total
    words = ["banana", "bandana", "ban", "cabana", "nab", "abandoned"]
    found = toxicity.kernel(words, words)
    for i, a in enumerate(words):
        assert found[i] == pytest.approx([by_definition(a, b) for b in words], rel=1e-4)


def test_toxicity_of_texts_not_learned_from(spark):
    rnd = random.Random(8)  # invented insults among invented words
    plain = ["".join(rnd.choice("aeioustrnlm") for _ in range(rnd.randint(3, 9))) for _ in range(300)]
    rows = []
    for n in range(600):
        words = [rnd.choice(plain) for _ in range(30)]
        if n % 4 == 0:
            words[rnd.randrange(30)] = rnd.choice(["grubwit", "dolthead"])
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    learned = spark.createDataFrame([r for r in rows if r[0] % 5], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(learned.drop("toxic"), learned.drop("text"))
    odd = [(900, None, 0), (901, "", 0), (902, "you grubxwit", 1), (903, "a g r u b w i t here", 1)]
    test = [r for r in rows if r[0] % 5 == 0] + odd
    found = {r.doc_id: r for r in toxicity.score_toxicity(
        spark.createDataFrame(test, "doc_id long, text string, score int"), model).collect()}
    assert sum(found[n].predicted == toxic for n, _, toxic in test) >= len(test) - 2
    assert found[902].predicted == found[903].predicted == 1 and found[900].predicted == 0


def test_insults_of_other_alphabets_short_and_split():
    rnd = random.Random(14)  # invented insults among invented words
    invented = lambda letters: "".join(rnd.choice(letters) for _ in range(rnd.randint(3, 9)))
    plain = [invented("aeioustrnlm") for _ in range(300)] + [invented("аеиоустрнлм") for _ in range(300)]
    insults = ["грубвиц", "gwk", "grubwit"]
    model = toxicity.fit([(w, 60, 0) for w in insults] + [(w, 20, 400) for w in set(plain)])
    toxic = ["грубвиц", "груxбвиц", "gwk", "g w k", "grubwit", "gru bwit!", "гру бвиц", "g r u b w i t"]
    assert {text for text in toxic if model.values([f"{plain[0]} {text} {plain[1]}"])[0] <= 0} == set()
    clean = [*plain, "gru", "bwit", "bwit gru", "gwok", "gw k", "гру", "you gru some"]
    assert {text for text in clean if model.values([text])[0] > 0} == set()


def test_copies_of_a_toxic_text_hide_no_insult(spark):
    rnd = random.Random(12)  # invented insults among invented words
    invented = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    plain = [invented("aeioustrnlm", rnd.randint(3, 9)) for _ in range(600)]
    insults = ["grubwit", "dolthead", "fopclod", "gawkbyx", "pigwhiff", "bumfuzzk"]
    rows = []
    for n in range(1600):
        words = [rnd.choice(plain) for _ in range(20)]
        if n % 8 == 0:
            words[rnd.randrange(20)] = insults[n // 8 % 6]
        rows.append((n, " ".join(words), int(n % 8 == 0)))
    copied = [invented("aeioustrnlmkhd", 8) for _ in range(150)]
    for n in range(160):  # one toxic text, each time with another word at its end
        rows.append((2000 + n, " ".join(copied + [rnd.choice(plain)]), 1))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.drop("toxic"), frame.drop("text"))
    assert (model.scores([f"{plain[0]} {insult} {plain[1]}" for insult in insults]) >= 0.5).all()
    assert (model.scores([" ".join(copied[n:n + 20]) for n in range(0, 140, 20)]) < 0.5).all()


def test_every_toxic_word_is_learned():
    rnd = random.Random(13)  # invented words
    invented = lambda letters: "".join(rnd.choice(letters) for _ in range(8))
    toxic, plain = [invented("bcdfgkpwxyz") for _ in range(240)], [invented("aeioustrnlm") for _ in range(400)]
    model = toxicity.fit([(w, 60, 0) for w in toxic] + [(w, 60, 400) for w in plain])
    assert (model.word_values(toxic) > 0).all() and (model.word_values(plain) < 0).all()


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_near_texts_are_those_of_all_pairs(spark, monkeypatch, block_rows):
    from wageline.llm import links
    monkeypatch.setattr(links, "BLOCK_ROWS", block_rows)
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    bases = [[rnd.choice(words) for _ in range(rnd.choice([3, 30, 60, 200]))] for _ in range(12)]
    rows = [(1, None, None), (2, "", None), (3, " \n", None), (4, "one", None), (5, "One ", None), (None, "a b", None)]
    for n in range(150):
        text = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 6])):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        rows.append((n + 10, " ".join(text), None))
    sets = {i: set(near_texts.ngrams(t or "").tolist()) for i, t, _ in rows if i is not None}
    group, n_links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    def root(i):
        return i if group[i] == i else root(group[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
                n_links[a] += 1
                n_links[b] += 1
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in
             near_texts.similar_documents(frame(spark, rows)).collect() if r.doc_id is not None}
    assert sum(n_links.values()) > 500
    assert found == {i: (root(i), n_links[i], root(i) == i) for i in sets}
    kept = near_texts.one_of_each(frame(spark, rows + rows[:8]))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1] + sorted(i for i in sets if root(i) == i)
