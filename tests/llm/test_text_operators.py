import random
import re
from collections import Counter

from lakeforge.llm import decontamination, language_id, lm_scoring
from lakeforge.llm.decontamination import contamination, decontaminated, passages_in
from lakeforge.llm.language_id import language_guess, language_profiles
from lakeforge.llm.license_scan import NAMES, license_passages, longer_templates
from lakeforge.llm.line_dedup import without_repeated_lines
from lakeforge.llm.lm_scoring import cross_entropy_difference

DOCS = "doc_id long, text string, n_words string"
SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog and then they went through the thick woods with their things",
    "de": "der schnelle braune fuchs springt über den faulen hund und dann gingen sie durch den dichten wald nach hause",
    "fr": "le rapide renard brun saute par dessus le chien paresseux et puis ils sont allés dans les bois avec leurs choses",
}


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


def test_language_of_unseen_texts(spark):
    rng = random.Random(0)
    rows = [(lang, " ".join(rng.choices(text.split(), k=30))) for lang, text in SAMPLES.items() for _ in range(40)]
    learned = language_profiles(spark.createDataFrame([*rows[::2], (None, "skipped"), ("en", None)], "lang string, text string"))
    odd = [("und", None), ("und", ""), ("und", "12 + 3 = 15 !"), ("en", "The " * 400_000), ("en", "THE Lazy DOG")]
    seen = spark.createDataFrame(rows[1::2] + odd, "lang string, text string").select("lang", language_guess(learned)("text").alias("g"))
    found = seen.select("lang", "g.*").collect()
    assert [r for r in found if r["lang"] != r["lang_pred"]] == []
    assert all(0 <= r["score"] <= 1 for r in found)
    assert seen.where("g.score = 0").count() == 3
    nothing = language_guess(language_profiles(spark.createDataFrame([], "lang string, text string")))
    assert spark.createDataFrame([("a",)], "text string").select(nothing("text").alias("g")).first()["g"]["lang_pred"] == "und"


def test_long_texts_are_counted_as_a_whole(monkeypatch):
    rng = random.Random(7)
    texts = ["", "a", "!", "".join(rng.choices("abÉ .", k=200)), "abc" * 40, "a" + " " * 50 + "b"]
    whole = [language_id.ngrams(t) for t in texts]
    for piece in (1, 2, 3, 7):
        monkeypatch.setattr(language_id, "PIECE", piece)
        for text, (grams, counts) in zip(texts, whole):
            found = language_id.ngrams(text)
            assert found[0].tolist() == grams.tolist() and found[1].tolist() == counts.tolist()


def test_ngrams_against_slices_of_the_text():
    rng = random.Random(11)
    for text in ["", " ", "a", "Éa  b", "中文!漢字 \x01x", *("".join(rng.choices("abÉ .中", k=60)) for _ in range(50))]:
        line = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "
        line = re.sub(" +", " ", line)
        slices = [line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1)]
        expected = Counter(g for g in slices if g != " " and not (len(g) == 3 and g[1] == " "))
        grams, counts = language_id.ngrams(text)
        number = {g: sum((1 if c == " " else ord(c)) << 21 * k for k, c in enumerate(reversed(g))) for g in expected}
        assert list(zip(grams.tolist(), counts.tolist())) == sorted((number[g], n) for g, n in expected.items())


def test_joined_texts_have_the_ngrams_of_the_single_ones(monkeypatch):
    texts = ["one two", "", "two", " ... ", "a", "b", "three\n", "one" * 20, "two"]
    monkeypatch.setattr(language_id, "JOINED", 8)
    together = list(language_id.joined(texts))
    assert len(together) == 4 and "\n".join(together) == "\n".join(texts)
    single, whole = (language_id.merged([language_id.ngrams(t) for t in some]) for some in (texts, together))
    assert single[0].tolist() == whole[0].tolist() and single[1].tolist() == whole[1].tolist()
    assert list(language_id.joined([])) == []


def test_guess_against_profiles_by_hand(spark):
    """Out-of-place distances worked out with plain lists."""
    def ranked(texts, ranks=400):
        counts = {}
        for text in texts:
            line = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
            for n in (1, 2, 3):
                for i in range(len(line) - n + 1):
                    gram = line[i:i + n]
                    if gram != " " and not (n == 3 and gram[1] == " "):
                        counts[gram] = counts.get(gram, 0) + 1
        key = [(-c, sum((1 if x == " " else ord(x)) << 21 * (len(g) - 1 - k) for k, x in enumerate(g)), g) for g, c in counts.items()]
        return [g for *_, g in sorted(key)][:ranks]

    rng = random.Random(3)
    rows = [(lang, " ".join(rng.choices(text.split(), k=12))) for lang, text in SAMPLES.items() for _ in range(8)]
    guess = language_guess(language_profiles(spark.createDataFrame(rows, "lang string, text string")))
    profiles = {lang: ranked([t for own, t in rows if own == lang]) for lang in SAMPLES}
    texts = ["The woods!", "dann über den hund", "le chien et les bois", "zzz fox", "ihr the les"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", guess("text").alias("g")).collect()
    for r in found:
        own = ranked([r["text"]])
        apart = {lang: sum(abs(top.index(g) - i) if g in top else 400 for i, g in enumerate(own)) for lang, top in profiles.items()}
        best = min(sorted(apart), key=apart.get)
        assert (r["g"]["lang_pred"], round(r["g"]["score"], 9)) == (best, round(1 - apart[best] / (400 * len(own)), 9))


def test_benchmark_passages_against_a_scan(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 13, 40])))) for i in range(12)] + [(50, None), (51, "!?"), (52, "W1 w2")]
    rows = []
    for i in range(150):
        part = rng.choice(items)[1] or ""
        filler = rng.choices(vocabulary, k=rng.choice([0, 5, 400]))
        rows.append((i, " ".join(filler) + "\n" + part.upper().replace(" ", ", ")))
    rows += [(500, None), (501, ""), (502, "- -"), (503, rows[0][1]), (503, rows[0][1])]

    def words(text):
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for doc_id, text in rows:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for k in range(max(1, len(item) - 12) if item else 0):
                window = item[k:k + 13]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item_id))
        expected.append((doc_id, len(doc), sorted(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)))
    docs, table = docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.SLICE, 40):  # one pass, and several
        monkeypatch.setattr(decontamination, "SLICE", size)
        found = [(r[0], r[1], sorted(r[2]), r[3], r[4]) for r in contamination(docs, table).collect()]
        assert sorted(found) == sorted(expected)
    clean = decontaminated(docs, table)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(e[0] for e in expected if not e[4])
    assert contamination(docs, table.limit(0)).where("contaminated").count() == 0
    assert contamination(docs.limit(0), table).count() == 0


def test_a_filter_on_passages_does_not_search_texts_again(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    found = docs.select("doc_id", passages_in(docs, [([b"a", b"b"], ["i"])]).alias("found")).where("found is not null")
    assert [(r.doc_id, r.found.hits, r.found["items"]) for r in found.collect()] == [(1, [0, 1], ["i"])]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(8)
    base = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 12))] for _ in range(40)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(base))
            edit = rng.randrange(5)
            if edit == 0:
                line.insert(rng.randrange(len(line) + 1), "new")
            elif edit == 1:
                line.pop(rng.randrange(len(line)))
            elif edit == 2:
                line[rng.randrange(len(line))] = f"v{rng.randrange(9)}"
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "a b a b a b a b\nb a b a b a b a"), (103, "\n\n"), (104, "word " * 20_000)]
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            repeats = any(words == s or min(len(words), len(s)) >= 5 and one_word_apart(words, s) for s in seen)
            if words:
                seen.append(words)
            if not (words and repeats):
                kept.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    docs = docs_of(spark, rows)
    found = without_repeated_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 40
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_rearranged_lines_hide_no_repeats(spark):
    lines = ["x 1 x 2 x p q r s t", "x 2 x 1 x p q r s t", "x 2 x 1 x p q r s u", "x 2 x 1 x p q r s"]
    found = without_repeated_lines(docs_of(spark, enumerate(lines))).collect()
    assert [r["doc_id"] for r in sorted(found) if r["n_removed"]] == [2, 3]


def test_long_lines_one_word_apart(spark):
    words = [f"w{i * i % 977}" for i in range(20_000)]
    lines = [words, words[:9_000] + words[9_001:], words[:17_000] + ["new"] + words[17_001:], words[:50] + words[51:60] + ["new"] + words[60:]]
    found = without_repeated_lines(docs_of(spark, [(i, " ".join(line)) for i, line in enumerate(lines)])).collect()
    assert [r["doc_id"] for r in sorted(found) if r["n_removed"]] == [1, 2]


def test_lines_go_only_from_the_row_that_repeats_them(spark):
    for doc_id in (None, 7):
        rows = [(doc_id, "one\ntwo\none"), (doc_id, "three\nfour\nfive"), (doc_id, "six\n\nseven"), (doc_id, "six\n\nseven"),
                (doc_id, None), (doc_id, None)]
        found = without_repeated_lines(docs_of(spark, rows)).collect()
        assert sorted((r["text"] or "", r["n_removed"]) for r in found) == [
            ("", 0), ("", 0), ("", 2), ("one\ntwo", 1), ("six\n\nseven", 0), ("three\nfour\nfive", 0)]


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"some text\n{notice}\nmore words about nothing at all"), (2, "This work is licensed under CC BY-NC 4.0!"),
            (3, "the version of the license was under discussion"), (4, None), (5, ""), (6, "one"), (1, f"x y\n{notice}\n{notice}"),
            (7, "intro\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee\n"
                "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\nend")]
    found = license_passages(docs_of(spark, rows)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "Apache-2.0"), (1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (7, "ISC")]
    assert all(r["dice"] == 1 for r in found)
    close = license_passages(docs_of(spark, [(1, "a b c d e x"), (2, "a b c x y z"), (3, "a b c d e f g h i j k l")]), {"L": "a b c d e f"}).collect()
    assert [(r["doc_id"], r["dice"]) for r in close] == [(1, 0.8)]
    assert license_passages(docs_of(spark, [(0, "")]).limit(0)).count() == 0


def test_every_licence_is_told_from_its_relatives(spark):
    texts = [(license, " ".join(text.split())) for license, text in longer_templates()]
    texts.append(("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
                  "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                  "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for "
                  "more details. You should have received a copy of the GNU General Public License along with this program."))
    found = license_passages(docs_of(spark, [(i, text) for i, (_, text) in enumerate(texts)])).collect()
    assert {license for license, _ in texts} == set(NAMES)
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, license) for i, (license, _) in enumerate(texts)]


def test_licences_against_every_passage_and_template(spark):
    rng = random.Random(12)
    vocabulary = ["the", "a", "of", "é2", "x", "licence", "under", "2", "0", "free", "use", "terms"]
    templates = {f"L{i}": " ".join(rng.choices(vocabulary, k=rng.choice([2, 3, 6, 12, 30]))) for i in range(12)}
    rows = []
    for i in range(300):
        words = rng.choice(list(templates.values())).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, rng.choice(["", "intro\n", "x_"]) + rng.choice([" ", "_", ", ", "\n"]).join(words).upper() + rng.choice(["", "\nend", "é"])))

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    expected = set()
    for doc_id, text in rows:
        for passage in {*text.split("\n"), text}:
            a, dice = pairs(passage), {}
            for name, template in templates.items():
                b = pairs(template)
                dice[name] = 2 * len(a & b) / max(1, len(a) + len(b))
            best = max(dice.values())
            if best >= 0.8:
                expected.add((doc_id, min(name for name, value in dice.items() if value == best)))
    found = license_passages(docs_of(spark, rows), templates).collect()
    assert len(expected) > 100 and sorted((r["doc_id"], r["license"]) for r in found) == sorted(expected)
    assert license_passages(docs_of(spark, rows), {"L": "word"}).count() == 0


def test_scores_tell_chosen_documents_from_others(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(SAMPLES["en" if i % 2 else "de"].split(), k=40))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, rows[1][1]), (502, rows[1][1])]
    docs = docs_of(spark, rows)
    chosen = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(1,), (None,), (9999,)], "doc_id long")
    whole = cross_entropy_difference(docs, chosen).collect()
    held_out = [r for r in whole if r["doc_id"] is not None and 100 <= r["doc_id"] < 200]
    assert all((r["score"] < 0) == (r["doc_id"] % 2 == 1) for r in held_out)
    assert len(whole) == len(rows) and {r["doc_id"] for r in whole if r["score"] is None} == {500, 501}
    monkeypatch.setattr(lm_scoring, "SLICE", 500)
    sliced = cross_entropy_difference(docs, chosen).collect()
    assert sorted((r["doc_id"], round(r["score"] or 0, 9)) for r in sliced) == sorted((r["doc_id"], round(r["score"] or 0, 9)) for r in whole)
    assert cross_entropy_difference(docs.limit(0), chosen).count() == 0
