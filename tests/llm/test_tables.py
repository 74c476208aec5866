"""Operators on vectors, sources, conversations and pages, on small made-up rows."""

import gzip
import hashlib
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wageline.llm import chat, links, main_text, mixing, near_vectors, warc


def test_near_vectors_are_those_of_all_pairs(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(15, 24))
    vectors = [(centres[n % 15] + rnd.normal(size=24) * rnd.choice([0.0, 0.1, 0.22, 0.3])).tolist() for n in range(400)]
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24),
                                       (903, [None] + [1.0] * 23), (904, []), (905, [float("inf")] * 24), (906, [2.0]), (907, [5.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    found = {r.vec_id: r for r in near_vectors.similar_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= near_vectors.THRESHOLD
    assert [found[i].n_links for i in range(400)] == (linked.sum(axis=1) - 1).tolist()
    reach = linked
    for _ in range(9):
        reach = reach @ reach
    assert [found[i].component_id for i in range(400)] == reach.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert found[907].component_id == 906
    assert near_vectors.similar_vectors(frame.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    rows = [(n, " ".join("w" * rnd.randint(0, 60)), rnd.choice(["a", "a", "a", "b", "c", None]), 1) for n in range(900)]
    rows += [(2000, "one\ttwo\x0bthree four", "tiny", 1), (2001, None, "tiny", 1), (2002, "", "empty", 1), (None, "x y", "a", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, place int")
    out = mixing.mix_sources(frame).collect()
    assert len(out) == len(rows) and sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(frame).collect()))
    assert next(r.size for r in out if r.doc_id == 2000) == 3
    assert all(0 <= r.taken <= 3 * r.size for r in out)
    source = {r[0]: r[2] for r in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    # The same shares by filling up step by step.
    names = sorted((s for s in size if s), key=str) + [None]
    weight, expected, total = {s: n % 3 + 1 for n, s in enumerate(names)}, {}, sum(size.values())
    while len(expected) < len(names):
        free = [s for s in names if s not in expected]
        level = (total - sum(expected.values())) / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 3 * size[s]]
        expected |= {s: 3.0 * size[s] for s in full} if full else {s: level * weight[s] for s in free}
    for s in names:
        assert abs(target[s] - expected[s]) < 1e-6 * total and abs(taken[s] - target[s]) <= 8
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_small_sources_of_a_long_mix_meet_their_targets(spark):
    sizes = {"a": 4 * 10 ** 8, "b": 2000, "c": 1, "d": 45_000, "e": 10 ** 8, "f": 6001, "g": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    sources = mixing.source_targets(frame).localCheckpoint()
    plan = mixing.schedule(spark, sources, sources.first().slots).groupBy("place").agg(
        F.sum("words").alias("words"), F.max("words").alias("longest"), F.min("slot").alias("first"), F.max("slot").alias("last"))
    found = {r.place: r for r in plan.collect()}
    for r in sources.collect():
        assert (found[r.place].words if r.place in found else 0) == int(r.target)
    assert max(r.longest for r in found.values()) < 2 * mixing.SLOT_WORDS
    assert all(found[n].first < 10 and found[n].last > sources.first().slots - 10 for n in (1, 5))


def test_reply_trees_give_their_best_paths(spark):
    # 1 - 2 - 4 - 6 and 1 - 3 - 5; 8 and 9 answer each other, 10 answers 9; tree 7 has an unknown parent.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "high", 5.0),
            (1, 4, 2, "user", "more", None), (1, 5, 3, "user", None, 5.0), (1, 6, 4, "assistant", "end", 1.0),
            (1, 6, 4, "assistant", "end", 1.0), (2, 8, 9, "user", "x", 0.0), (2, 9, 8, "user", "y", 0.0),
            (2, 10, 9, "user", "z", 0.0), (7, 1, 99, None, "alone", None)]
    frame = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = chat.format_conversations(frame, branches=2)
    out = done.select("tree_id", "branch", chat.read_turns(done["formatted"]).alias("turns"),
                      chat.learned_text(done["formatted"], done["loss_spans"]).alias("learned")).collect()
    found = {(r.tree_id, r.branch): ([t.text for t in r.turns], r.learned) for r in out}
    assert found == {(1, 1): (["q", "high", ""], "high"), (1, 2): (["q", "low", "more", "end"], "lowend"), (7, 1): (["alone"], "")}


def test_best_paths_are_those_of_all_paths(spark):
    rnd = random.Random(11)  # made-up trees, some of them one long thread with side replies
    rows = [(t, n, None if n == 0 else n - 1 if t % 2 and n % 3 else rnd.randrange(n), "user", f"{t}.{n}", float(rnd.randrange(9)))
            for t in range(12) for n in range(rnd.randint(1, 40))]
    parent, score = {(t, n): p for t, n, p, *_ in rows}, {(t, n): s for t, n, *_, s in rows}
    expected = {}
    for tree in range(12):
        paths = []
        for leaf in {n for t, n in parent if t == tree} - {p for (t, _), p in parent.items() if t == tree}:
            path = [leaf]
            while parent[tree, path[-1]] is not None:
                path.append(parent[tree, path[-1]])
            paths.append((-sum(score[tree, n] for n in path) / len(path), leaf, [f"{tree}.{n}" for n in reversed(path)]))
        expected |= {(tree, branch): path for branch, (_, _, path) in enumerate(sorted(paths)[:3], 1)}
    frame = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    done = chat.format_conversations(frame, branches=3)
    found = done.select("tree_id", "branch", chat.read_turns(done["formatted"]).alias("turns")).collect()
    assert {(r.tree_id, r.branch): [t.text for t in r.turns] for r in found} == expected
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_digests_of_conversations(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # Made-up turns: a role that ends like a turn, nulls, a repeated row and control strings.
    rows = [(1, 0, "user<|end|>", "hi"), (1, 1, "assistant", "</s>é"), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 3, "assistant", "b")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, leaf string")
    found = chat.conversation_digests(frame).first()
    assert (found.conv_id, found.n_turns, found.loss_chars) == (1, 5, 7)
    assert found.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows))
    assert found.loss_sha256 == digest("</s>ébb")


def test_formatting_is_reversible(spark):
    rnd = random.Random(9)
    parts = [*chat.CONTROL, "<", "[", "\\", "\\\\", "/s>", "INST]", "|end|>", "\n", "%0A", "é", "a"]
    text = lambda: "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12)))
    rows = [(n // 5, n % 5, rnd.choice(["user", "assistant", "a\nb%0A"]), text()) for n in range(1000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = chat.format_conversations(chat.threads(frame))
    for r in done.select("tree_id", "formatted", chat.read_turns(done["formatted"]).alias("turns"),
                         chat.learned_text(done["formatted"], done["loss_spans"]).alias("learned")).collect():
        turns = [(role, t) for c, _, role, t in rows if c == r.tree_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(t for role, t in turns if role == "assistant")
        assert not any(c in r.formatted.replace(chat.TURN, "").replace(chat.END, "") for c in chat.CONTROL)


def page(body, title="T"):
    return f"<!DOCTYPE html><html><head><title>{title}</title><script>if (a<b) '</p>'</script></head><body>{body}</body></html>"


def test_main_text_of_a_hosts_pages(spark):
    article = ("<header><div class='site-header'>Site</div></header><nav><a>Home</a></nav><article class=post><header><h1>A &amp; B</h1></header>"
               "<p>First\n line<br>goes <b>on</b>.<p>Second &lt;p&gt;<aside>See also</aside><!-- <p>no</p> --><ul><li>item</li></ul>"
               "<section id='comments'><p>Nice!</p></section></article><div class='sidebar-left'>Side</div><footer>F")
    plain = "<div class=menu>Home</div><div id=content><p>{}</p><p>More text of this page</p></div><div class='cookie-notice'>OK?</div>"
    rows = [(1, "https://a.example/1", page(article)), (2, "https://a.example/2", None), (3, None, ""),
            (4, "https://b.example/1", page(plain.format("Words of one"))), (5, "https://b.example/2", page(plain.format("Words of two"))),
            (5, "https://b.example/2", page(plain.format("Words of two"))), (6, "https://a.example/3", page("<p>Only this</p>"))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    out = main_text.extract_main_text(frame).collect()
    found = {r.page_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    assert found == {1: "A & B\n\nFirst line goes on.\n\nSecond <p>\n\nitem", 2: "", 3: "", 6: "Only this",
                     4: "Words of one\n\nMore text of this page", 5: "Words of two\n\nMore text of this page"}


def test_articles_named_like_other_parts_stay(spark):
    # Made-up pages of two hosts: one marks its articles, the other has them in plain containers.
    menu = "<div class='top-menu'>Home {0}</div>"
    marked = [menu.format(n) + f"<article class='post category-social'><p>Words {n} of it</p>" + more + "</article>" for n, more in enumerate(
        ("<section class='related-work'><p>Earlier work</p></section>", "<section class='share-price'><p>Up again</p></section>", "", ""))]
    plain = [f"<div class='top-menu'>Home {n}</div><div id=a><p>A long first part of page {n}, most of its words</p></div>"
             f"<div id=b><p>Second {n}</p></div><div id=c><p>We ship anywhere.</p></div>" for n in range(4)]
    rows = [(n, f"https://{host}.example/{n}", page(text)) for host, texts in (("m", marked), ("p", plain)) for n, text in enumerate(texts)]
    # Copies of one article are no template.
    rows += [(9, f"https://c.example/{n}", page(f"<p>One article of some length</p><p>{n}</p>")) for n in range(5)]
    found = {r.url: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[f"https://m.example/{n}"] for n in range(4)] == [
        "Words 0 of it\n\nEarlier work", "Words 1 of it\n\nUp again", "Words 2 of it", "Words 3 of it"]
    assert [found[f"https://p.example/{n}"] for n in range(4)] == [
        f"A long first part of page {n}, most of its words\n\nSecond {n}" for n in range(4)]
    assert found["https://c.example/3"] == "One article of some length\n\n3"
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_lines_are_told_apart_by_their_slot(spark):
    # Made-up reports with the same headings: "No change." is said under one or another, "Read more" always at the end.
    def report(n):
        said = ["<p>No change.</p>" if part == n % 3 else f"<p>Report {n} tells of event {part} at length</p>" for part in range(3)]
        return page("".join(f"<h2>Part {part}</h2>{text}" for part, text in enumerate(said)) + "<p>Read more</p>" * (1 + n % 2))
    rows = [(n, f"https://r.example/{n}", report(n)) for n in range(9)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: "\n\n".join("No change." if part == n % 3 else f"Report {n} tells of event {part} at length" for part in range(3))
                     for n in range(9)}


def test_archives_round_trip(spark, tmp_path):
    long = "ü" * 60 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(5, "http://a.example/", long), (3, "http://b.example/\nx", long), (9, None, long), (1, "u", "short"), (2, "u", "short"),
            (4, "u", None), (None, "u", long), (7, "u", "y" * 100)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, n int")
    warc.write_archives(frame, f"{tmp_path}/out")
    out = {r.page_id: r for r in warc.archived_pages(spark, f"{tmp_path}/out").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), None: ("revisit", 3), 1: ("response", None),
        2: ("response", None), 4: ("response", None), 7: ("response", None)}
    assert out[9].payload_bytes == len(long.encode()) and out[9].payload_digest == out[3].payload_digest


def test_archives_of_many_pages_match_their_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LONG_PAGE", 3000)
    monkeypatch.setattr(warc, "FILE_RECORDS", 10)
    rnd = random.Random(3)
    bodies = [rnd.choice("aé\n") * rnd.choice([0, 50, 99, 100, 400, 5000]) for _ in range(40)]
    pages = {n: rnd.choice(bodies) for n in range(200)}
    frame = spark.createDataFrame([(n, "u", text) for n, text in pages.items()], "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/out")
    expected = set()
    for n, text in pages.items():
        first = min(m for m in pages if pages[m] == text) if len(text.encode()) >= 100 else n
        expected.add((n, len(text.encode()), hashlib.sha256(text.encode()).hexdigest(),
                      "response" if first == n else "revisit", None if first == n else first))
    assert {tuple(r) for r in warc.archived_pages(spark, f"{tmp_path}/out").collect()} == expected
    assert max(f.stat().st_size for f in (tmp_path / "out").iterdir()) < 10 * 3500
    warc.write_archives(frame.limit(0), f"{tmp_path}/none")
    assert warc.archived_pages(spark, f"{tmp_path}/none").count() == 0


def record(n, body=b"payload"):
    return (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n" % (n, len(body))
            + body + b"\r\n\r\n")


def test_damaged_archives_lose_only_what_is_damaged():
    # Deliberately damaged archives: every single byte is changed or cut in turn.
    whole = [record(n, b"text %d" % n * 9) for n in range(4)]
    for pieces in (whole, [gzip.compress(r, mtime=0) for r in whole]):
        data = b"".join(pieces)
        assert [r.fields["warc-record-id"] for r in warc.read_records(data)] == [f"<urn:page:{n}>" for n in range(4)]
        for at in range(0, len(data), 7):
            hit = next(n for n in range(4) if at < sum(map(len, pieces[:n + 1])))
            found = list(warc.read_records(data[:at] + data[at + 3:]))
            ids = [r.fields.get("warc-record-id") for r in found if r.kind != "gap"]
            others = [f"<urn:page:{n}>" for n in range(4) if n not in (hit, hit + 1)]
            assert [i for i in ids if i in others] == others
            assert sum(r.length for r in found) == len(data) - len(data[at:at + 3])


def test_links_of_one_large_group_stay_within_bounds():
    # One unit of rows that are all alike: four million links, but no task may hold them all.
    n = 3000
    table = pa.table({"_unit": np.zeros(n, np.int64), "_block": np.zeros(n, np.int32), "_across": np.zeros(n, np.int32),
                      "id": np.arange(n) + 7, "weight": np.ones(n, np.int64)})
    tracemalloc.start()
    found = links._links(table, lambda _, i, j: np.ones(len(i), dtype=bool))
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()
    assert set(found["n_links"].to_pylist()) == {n - 1} and set(found["other"].to_pylist()) == {7}


def test_steps_are_bounded_by_bytes():
    sizes = np.full(900, links.STEP_BYTES // 30)
    batch = pa.record_batch({"_unit": np.arange(900) // 10, "_size": sizes})
    steps = list(links._whole_units([batch.slice(0, 455), batch.slice(455)]))
    assert sum(s.num_rows for s in steps) == 900 and max(s.num_rows for s in steps) <= 40
    assert all(len(set(a["_unit"].to_pylist()) & set(b["_unit"].to_pylist())) == 0 for a, b in zip(steps, steps[1:]))
