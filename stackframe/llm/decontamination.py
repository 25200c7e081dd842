"""Benchmark passages in training documents, found with a positional inverted index.

The index holds, for every word that a benchmark uses, each place where a document has it. A
test phrase is looked up from its rarest word: each posting of that word, moved back by the
word's offset, proposes a start, and the postings of all other words must confirm it at their
own offsets. Everything is DataFrame work: the index is one pass over the texts without a
shuffle, common words are never expanded against phrases, and the size of a broadcast is left
to Spark, which knows the size of the stored phrase table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackframe.llm.text import ascii_lower, stored, words

#: Letters and digits of any script, after A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
#: Stands after the last word of every document, so that its place is the document's length.
END = ""


def terms(text: Column) -> Column:
    return words(ascii_lower(text.cast("string")), TERM)


def test_phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Every distinct run of ``length`` words of the items, with the items it comes from.

    An item of fewer words is one phrase; an item without words has none. Reads item_id and text.
    """
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), terms(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    runs = cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, length))).alias("phrase"))
    return runs.groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (doc_key, doc_id, term, place) of the vocabulary's words in every whole text.

    ``doc_key`` tells rows apart that share a doc_id but not a text. The posting of ``END`` gives
    each document's number of words.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.concat(terms(F.col("text")), F.array(F.lit(END))).alias("words"))
    found = keyed.select("doc_key", "doc_id", F.posexplode("words").alias("place", "word"))
    return found.join(vocabulary, "word").select("doc_key", "doc_id", "term", "place")


def phrase_matches(index: DataFrame, phrases: DataFrame, slack: int = 0, least_share: float = 1.0) -> DataFrame:
    """Places where a phrase occurs: doc_key, phrase_id, start, length.

    ``phrases`` has phrase_id and terms (in order). With ``slack`` a word may stand that many places
    from where it should, and ``least_share`` of the words is enough: proximity matches. Where k
    words may be missing, starts are proposed by the k + 1 rarest, one of which every match has.
    """
    postings = index.select("doc_key", "term", "place")
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    spread = phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    ranked = stored(spread.join(counts, "term", "left").groupBy("phrase_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "offset", "term"))).alias("ranked")), "phrases")
    least = F.ceil(least_share * F.size("ranked"))
    rarest = F.slice("ranked", F.lit(1), (F.size("ranked") - least + 1).cast("int"))
    # The small tables are stored so that Spark knows their size and need not shuffle the index for them.
    first = stored(ranked.select("phrase_id", F.explode(rarest).alias("word")).select("phrase_id", "word.term", "word.offset"), "rarest-words")
    starts = postings.join(first, "term").select("doc_key", "phrase_id", (F.col("place") - F.col("offset")).alias("start")).where(
        F.col("start") >= -slack).distinct()

    def confirmed(starts: DataFrame, lists: DataFrame, words: Column, least: Column) -> DataFrame:
        """The starts at which at least ``least`` of a phrase's ``words`` stand where they should."""
        wanted = stored(ranked.select("phrase_id", least.alias("least"), F.explode(words).alias("word")).select("phrase_id", "least", "word.term", "word.offset"), "words")
        at = F.col("start") + F.col("offset")
        expected = starts.join(wanted, "phrase_id").withColumn("place", F.explode(F.sequence(at - slack, at + slack)))
        return lists.join(expected, ["doc_key", "term", "place"]).groupBy("doc_key", "phrase_id", "start", "least").agg(
            F.count_distinct("offset").alias("found")).where("found >= least").select("doc_key", "phrase_id", "start")

    if least_share >= 1:
        # The lists of the two rarest words alone rule out most starts, before those of common words are read.
        two = F.slice("ranked", 1, 2)
        rare = stored(ranked.select(F.explode(two).alias("word")).select("word.term").distinct(), "rare-words")
        starts = stored(confirmed(starts, postings.join(rare, "term"), two, F.size(two)), "starts")
        documents = stored(starts.select("doc_key").distinct(), "documents")
        postings = postings.join(documents, "doc_key", "left_semi")
    return confirmed(starts, postings, F.col("ranked"), least).join(
        ranked.select("phrase_id", F.size("ranked").alias("length")), "phrase_id")


def benchmark_overlap(docs: DataFrame, items: DataFrame, slack: int = 0, least_share: float = 1.0) -> DataFrame:
    """Per document, the words inside benchmark phrases and the items they come from.

    Reads doc_id and text of ``docs``, item_id and text of ``items``; other columns are ignored. Null
    and empty texts have no words and match nothing. Equal rows get equal results, and rows that
    share only a doc_id are judged one by one. An item without an id counts as a hit, but is not named. Returns doc_id, doc_key, n_words, n_hit, n_items,
    items (ids in string order) and contaminated.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    phrases = stored(test_phrases(items).withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    vocabulary = stored(phrases.select(F.explode("phrase").alias("word")).distinct().union(
        docs.sparkSession.range(1).select(F.lit(END).alias("word"))).select("word", F.monotonically_increasing_id().alias("term")), "vocabulary")
    index = stored(positional_index(docs, vocabulary), "postings")
    in_order = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "word")).join(vocabulary, "word").groupBy("phrase_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("offset", "term"))), lambda word: word["term"]).alias("terms"))
    matches = stored(phrase_matches(index, in_order, slack, least_share), "matches")

    end = F.col("start") + F.col("length")
    earlier = F.max(end).over(Window.partitionBy("doc_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(end - F.greatest(F.col("start"), F.coalesce(earlier, F.lit(0))), F.lit(0))
    hit = matches.select("doc_key", "start", "length").distinct().withColumn("new", new).groupBy("doc_key").agg(F.sum("new").alias("n_hit"))
    named = matches.select("doc_key", "phrase_id").distinct().join(phrases.select("phrase_id", F.explode("items").alias("item")), "phrase_id").groupBy(
        "doc_key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    lengths = index.join(vocabulary.where(F.col("word") == END), "term").select("doc_id", "doc_key", F.col("place").cast("long").alias("n_words"))
    found = lengths.join(hit.join(named, "doc_key", "left"), "doc_key", "left")
    return found.select("doc_id", "doc_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
