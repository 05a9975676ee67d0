import math
import random

import pytest
import zstandard

from tabforge.llm.quality import HEAD_START, PIECE, QualityModel, fit_quality, good_documents, score_quality
from tabforge.llm.toxicity import Lexicon, fit_toxicity, learn_terms, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


def test_the_automaton_finds_what_edit_distances_say():
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abé") for _ in range(rnd.randrange(4, 8)))
    terms = [word() for _ in range(12)]
    lexicon = Lexicon([*terms, "zoo*"])
    words = [word() for _ in range(1500)] + terms + ["zoology", "zo", "zooo", "zo0"]
    lexicon.learn(words)
    for w in words:
        nearest = min(distance(w, term) for term in terms)
        want = 1 if nearest == 0 or w.startswith("zoo") else 2 if nearest == 1 and len(w) >= 5 else 0
        assert lexicon.known[w] == want, w


def test_misspelled_stems_are_found():
    # Made-up words.
    lexicon = Lexicon(["grobn*", "vixwort"], ordinary=["robn"])
    wanted = {"grobnaken": 1, "gribnaken": 2, "gobnaken": 2, "grrobnaken": 2, "xrobnaken": 2, "robnaken": 0, "gribmaken": 0, "grib": 0}
    lexicon.learn(list(wanted))
    assert lexicon.known == wanted


def test_quotations_are_followed_from_the_start_of_a_paragraph():
    # Made-up sentences around a made-up insult.
    lexicon, long = Lexicon(["grobnak"]), "word " * 40
    plain = ['"Hello there" he said, you grobnak, and "bye"', 'a 5" pipe, you grobnak, and "bye"', '"never closed\n\nyou grobnak" he', "„Ja“, du grobnak, „nein“"]
    quoted = [f'"{long}grobnak {long}" he said', "« un grobnak » dit-il", "»ein grobnak« sagt", "„ein grobnak“", '" a grobnak "', f'“{long}grobnak\n\n“and more”', '“he said "no" to a grobnak”']
    assert [lexicon.counts(text) for text in plain] == [(1, 0, 0)] * len(plain)
    assert [lexicon.counts(text) for text in quoted] == [(0, 0, 1)] * len(quoted)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: bad ones shout, toxic ones hold one of two made-up insults."""
    rnd = random.Random(2)
    rows = []
    for n in range(600):
        words = ["".join(rnd.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(3)) for _ in range(60)]
        good, toxic = rnd.random() < 0.7, rnd.random() < 0.3
        if toxic:
            words[rnd.randrange(60)] = rnd.choice(["grobnak", "vixwort"])
        rows.append((n, " ".join(words) if good else "!! ".join(words).upper(), int(good), int(toxic)))
    docs = spark.createDataFrame([(n, text, 0.0) for n, text, _, _ in rows] + [(None, None, 0.0), (7, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(n, q, t) for n, _, q, t in rows] + [(7000, 1, None)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_of_held_out_texts(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels)
    scored = score_quality(docs, model)
    assert scored.count() == docs.count()
    joined = scored.join(labels, "doc_id").where("pmod(crc32(cast(doc_id as string)), 4) = 2 and doc_id <> 7").collect()
    assert sum(r.predicted == r.quality for r in joined) >= 0.95 * len(joined) > 50
    assert good_documents(docs, model).columns == docs.columns
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score = 0.5").count() == docs.count()


def test_only_documents_predicted_good_are_kept(labelled):
    docs, _ = labelled
    unsure = QualityModel(b"\n", b"\n", (0.0, 0.4))  # every text scores 0.6
    assert score_quality(docs, unsure).where("predicted = 1").count() == good_documents(docs, unsure).count() == 0


def test_toxicity_of_held_out_and_misspelled_texts(spark, labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    joined = score_toxicity(docs, model).join(labels, "doc_id").where("pmod(crc32(cast(doc_id as string)), 3) = 1 and doc_id <> 7").collect()
    assert sum(r.predicted == r.toxic for r in joined) >= 0.95 * len(joined) > 50
    odd = spark.createDataFrame([(1, "a grobnjak here"), (2, 'he wrote "grobnak" again'), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.plain, r.misspelled, r.quoted) for r in score_toxicity(odd, model).collect()}
    assert found == {1: (0, 1, 0), 2: (0, 0, 1), 3: (0, 0, 0)}
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("predicted = 1").count() == 0


def test_rare_terms_are_learned_but_not_from_copies_of_one_text(spark):
    # Made-up texts and insults: one insult is in 12 of 1,000 toxic texts, another in 12 near copies of one text.
    rnd = random.Random(4)
    prose = lambda: ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    copied = [*prose(), "vixwort"]
    rows = [(" ".join(prose()), 0) for _ in range(3000)]
    rows += [(" ".join([*prose(), "grobnak" if n < 12 else "plumdorf"]), 1) for n in range(988)]
    rows += [(" ".join([*copied, f"x{n}"]), 1) for n in range(12)]
    terms = learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert any("grobnak".startswith(term.rstrip("*")) for term in terms)
    assert not any("vixwort".startswith(term.rstrip("*")) for term in terms)


def test_words_around_a_term_tell_quotation_from_abuse(spark):
    # Made-up prose around a made-up insult: abuse addresses somebody, reports name the word, mostly in quotation marks.
    rnd = random.Random(9)
    prose = lambda: ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(30)]
    rows = [(n, " ".join([*prose(), "zou", "grobnak", *prose()]), 1) for n in range(300)]
    rows += [(n, " ".join([*prose(), "mention", "of", '"grobnak"', *prose()]), 0) for n in range(300, 340)]
    rows += [(n, " ".join(prose()), 0) for n in range(340, 1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    assert model.context["mention"] > 0
    texts = ["zou grobnak here", "a mention of grobnak here", 'he wrote "a grobnak" here', "nothing"]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    plain, named, marked, nothing = (r.score for r in sorted(scored, key=lambda r: r.doc_id))
    assert plain >= 0.7 > max(named, marked) and nothing < 0.5


def test_compressed_sizes_of_whole_texts_make_the_score():
    # Made-up texts, one longer than several pieces.
    good, bad = b"the quick brown fox jumps over the lazy dog " * 20, b"BUY NOW!!! CHEAP $$$ CLICK HERE " * 20
    model = QualityModel(good, bad, (5.0, 0.25))
    for text in (b"", b"the lazy dog", b"CLICK HERE $$$", (good + bad) * 3):
        left = {}
        for name, known in (("good", good), ("bad", bad)):
            packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT), level=3, write_checksum=False, write_content_size=False, write_dict_id=False)
            left[name] = sum(len(packer.compress(text[n : n + PIECE])) for n in range(0, len(text), PIECE))
        difference = (left["bad"] - left["good"]) / (len(text) + HEAD_START)
        assert math.isclose(model.score([text])[0], 1 / (1 + math.exp(-5 * difference - 0.25)), abs_tol=0.02)


def test_long_labelled_texts_take_part_in_the_fit(spark):
    # Made-up texts, all longer than 20,000 characters.
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice(words) for _ in range(5000)) for words in (["calm", "river", "stone"], ["WIN", "CASH", "NOW!!"]) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(n, int(n < 12)) for n in range(24)], "doc_id long, quality int"))
    assert {r.doc_id: r.predicted for r in score_quality(docs, model).collect()} == {n: int(n < 12) for n in range(24)}


def test_a_changed_letter_does_not_hide_a_term(spark):
    # Made-up prose; "grobnik" is an ordinary word one letter from the made-up insult "grobnak".
    rnd = random.Random(6)
    prose = lambda: ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    rows = [(n, " ".join([*prose(), "grobnak" if n < 300 else "grobnik" if n < 600 else "so"]), int(n < 300)) for n in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    texts = ["you grobnak", "you grobnzk", "you grobnik", 'he wrote "grobnzk"']
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    plain, changed, ordinary, quoted = (r.score for r in sorted(scored, key=lambda r: r.doc_id))
    assert plain == changed >= 0.7 > max(ordinary, quoted)
