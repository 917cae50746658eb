"""Text features of reviews, computed with built-in array functions so no Python runs per row.

Lexicons (word lists, bounded by a language's vocabulary) are broadcast as lists that a hash of the word picks from. A review
stays one row throughout: its words are looked up, tagged and counted with higher-order functions, so nothing is sorted or
shuffled beyond the reviews themselves.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import split_tokens, strip_punctuation
from revlens.operators.topk import top_n

# Spark ML's default English stop list (StopWordsRemover.loadDefaultStopWords("english")), 181 words in its order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself", "yourselves",
    "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to", "from", "up",
    "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've",
    "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)

# Suffix rules for words outside the tag lexicon, tried in this order; anything else is a noun.
SUFFIX_TAGS = (
    (("ly",), "RB"),
    (("ing", "ed"), "VB"),
    (("ous", "ful", "less", "able", "ible", "ive"), "JJ"),
)

# Sentiment constants: damping of a booster at distance 1, 2 and 3 before a word, the weight of words before
# the first contrast word, and the normalisation constant of the compound score.
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
COMPOUND_ALPHA = 15.0

# Lists that the words of a lexicon are dealt over.
SLOTS = 512


# ---------------------------------------------------------------- cleaning and tokens

def clean_text(reviews: DataFrame) -> DataFrame:
    """(review_id, clean_text): ASCII punctuation deleted, each ASCII digit turned into one space."""
    return reviews.select("review_id", strip_punctuation(F.col("text")).alias("clean_text"))


def token_columns(parts: Column) -> tuple[Column, Column]:
    """(num, tokens) from split text: the token count with empty tokens, and the non-empty tokens in order.
    ``parts`` should be a column computed beforehand, so the split runs once."""
    return F.size(parts).cast("int"), F.array_remove(parts, "")


def review_tokens(reviews: DataFrame) -> DataFrame:
    split = reviews.select("review_id", split_tokens(strip_punctuation(F.col("text"))).alias("_parts"))
    num, tokens = token_columns(F.col("_parts"))
    return split.select("review_id", num.alias("num"), tokens.alias("tokens"))


def stop_word_column(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Raw text lower-cased and split, stop words removed ignoring case; empty tokens are not stop words."""
    return F.filter(split_tokens(text), lambda x: ~F.lower(x).isin(*stop_words))


def stop_word_terms(reviews: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(review_id, terms): raw text lower-cased and split, English stop words removed (empty tokens stay)."""
    return reviews.select("review_id", stop_word_column(F.col("text"), stop_words).alias("terms"))


# ---------------------------------------------------------------- lexicons

def _sentiment_entries(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("token", F.col("kind").alias("_kind"), F.col("value").alias("_value"))


def _tag_entries(tag_lexicon: DataFrame) -> DataFrame:
    return tag_lexicon.select("token", F.col("tag").alias("_tag"))


def rule_tag(token: Column) -> Column:
    """The tag of a word outside the tag lexicon: the first matching suffix rule, else NN."""
    rule = F.lit("NN")
    for suffixes, tag in reversed(SUFFIX_TAGS):
        cond = F.lit(False)
        for s in suffixes:
            cond = cond | token.endswith(s)
        rule = F.when(cond, F.lit(tag)).otherwise(rule)
    return rule


def _looked_up(tokens: DataFrame, lexicon: DataFrame, name: str) -> DataFrame:
    """``tokens`` with a column ``name``: the entries of ``lexicon`` dealt over ``SLOTS`` lists by a hash of their token. The
    same broadcast row goes with every review, so its words are looked up in place: none is exploded and gathered again."""
    slots = lexicon.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    dealt = slots.join(lexicon.withColumn("slot", _slot(F.col("token"))), "slot", "left").groupBy("slot").agg(
        F.collect_list(F.when(F.col("token").isNotNull(), F.struct(*lexicon.columns))).alias("entries"))
    index = dealt.agg(F.sort_array(F.collect_list(F.struct("slot", "entries"))).alias("all")).select(
        F.transform("all", lambda x: x["entries"]).alias(name))
    return tokens.crossJoin(F.broadcast(index))


def _slot(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(SLOTS))


def _entries(name: str, token: Column) -> Column:
    """The entries of ``token`` in the lexicon column ``name``."""
    return F.filter(F.get(F.col(name), _slot(token)), lambda e: e["token"] == token)


def _tags() -> Column:
    """Per distinct token of a review its tags: those of the tag lexicon or, for other words, that of the suffix rules."""
    known = F.transform(F.array_distinct("tokens"), lambda token: F.struct(
        token.alias("token"), F.transform(_entries("_tag_index", token), lambda e: e["_tag"]).alias("tags")))
    return F.transform(known, lambda x: F.when(F.size(x["tags"]) > 0, x["tags"]).otherwise(F.array(rule_tag(x["token"])))).alias("_tags")


def _hits() -> Column:
    """Per review, its tokens found in the sentiment lexicon as (pos, kind, value), in token order."""
    return F.flatten(F.transform("tokens", lambda token, pos: F.transform(_entries("_sentiment_index", token), lambda e: F.struct(
        pos.alias("pos"), e["_kind"].alias("kind"), e["_value"].alias("value"))))).alias("_s")


def sparse_valences(hits: Column, contrast: Column) -> Column:
    """The weighted valence of each valence word among a review's lexicon hits ``(pos, kind, value)``, whose first contrast word
    is ``contrast``. Both should be columns computed beforehand, as every word looks at them.

    For a valence word v: add b*sign(v)*damping for each booster b one to three tokens before it; multiply by
    the negator value when a negator lies within those three; weigh by 0.5 before the first contrast word and by
    its value after it. Boosters and negators are lexicon words, so those within three tokens are among the
    three hits just before: each word looks at a fixed number of neighbours, however long the review.
    """
    contrast_at, after = contrast["pos"], contrast["value"]
    m = F.size(hits)
    idx = F.when(m > 0, F.sequence(F.lit(0), m - 1)).otherwise(F.array().cast("array<int>"))

    def damping(dist):
        expr = F.lit(None).cast("double")
        for d, damp in reversed(list(enumerate(BOOSTER_DAMPING, start=1))):
            expr = F.when(dist == d, F.lit(damp)).otherwise(expr)
        return expr

    def weighted(j):
        e = F.get(hits, j)
        v = F.when(e["kind"] == "valence", e["value"])
        boost = F.lit(0.0)
        negator = F.lit(None).cast("double")
        for back in (3, 2, 1):
            c = F.get(hits, F.when(j - back >= 0, j - back))
            dist = e["pos"] - c["pos"]
            boost = boost + F.coalesce(F.when(c["kind"] == "booster", c["value"] * damping(dist)), F.lit(0.0))
            negator = F.coalesce(F.when((c["kind"] == "negator") & (dist <= 3), c["value"]), negator)
        v1 = v + boost * F.signum(v)
        v2 = F.when(negator.isNotNull(), v1 * negator).otherwise(v1)
        v3 = (F.when(contrast_at.isNull(), v2)
              .when(e["pos"] < contrast_at, v2 * F.lit(BEFORE_CONTRAST))
              .when(e["pos"] > contrast_at, v2 * after)
              .otherwise(v2))
        return F.when(v.isNotNull(), v3)

    return F.filter(F.transform(idx, weighted), lambda x: x.isNotNull())


def valence_masses(v: Column, n_tokens: Column) -> list[Column]:
    """_P, _N, _U, _S: positive mass sum(v+1), negative mass sum(|v|+1), neutral count (tokens whose weighted
    valence is 0 or missing), and sum(v), from the weighted valences ``v`` of a review of ``n_tokens`` tokens."""
    zero = F.lit(0.0)
    return [
        F.aggregate(v, zero, lambda a, x: a + F.when(x > 0, x + 1).otherwise(zero)).alias("_P"),
        F.aggregate(v, zero, lambda a, x: a + F.when(x < 0, F.abs(x) + 1).otherwise(zero)).alias("_N"),
        (n_tokens - F.size(F.filter(v, lambda x: x != 0))).cast("double").alias("_U"),
        F.aggregate(v, zero, lambda a, x: a + x).alias("_S"),
    ]


def sentiment_columns() -> list[Column]:
    """neg, neu, pos, compound from the masses of ``valence_masses``.

    Shares of the total mass are rounded to 3 places and the compound s/sqrt(s^2+15) to 4, then scaled by 100
    and truncated to int. No tokens gives zeros.
    """
    p, q, u, s = F.col("_P"), F.col("_N"), F.col("_U"), F.col("_S")
    total = p + q + u

    def scaled(x):
        return F.when(total > 0, (x * 100).cast("int")).otherwise(F.lit(0))

    compound = F.round(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4)
    return [scaled(F.round(q / total, 3)).alias("neg"), scaled(F.round(u / total, 3)).alias("neu"),
            scaled(F.round(p / total, 3)).alias("pos"), scaled(compound).alias("compound")]


def _tag_counts() -> list[Column]:
    """How many distinct tokens have a tag JJ*, NN*, VB* and RB*."""
    def count(prefix: str) -> Column:
        return F.size(F.filter("_tags", lambda tags: F.exists(tags, lambda t: t.startswith(prefix)))).cast("int")

    return [count(p).alias(name) for p, name in
            (("JJ", "adj_count"), ("NN", "noun_count"), ("VB", "verb_count"), ("RB", "adv_count"))]


def _scored(found: DataFrame, keep: list[str]) -> DataFrame:
    """From per-review ``_n`` and ``_s``, the sentiment masses (staged so each array is built once)."""
    contrast = F.get(F.filter("_s", lambda x: x["kind"] == "contrast"), 0)
    v = found.select(*keep, "_n", "_s", contrast.alias("_c")).select(*keep, "_n", sparse_valences(F.col("_s"), F.col("_c")).alias("_v"))
    return v.select(*keep, *valence_masses(F.col("_v"), F.col("_n")))


def pos_counts(tokens: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """(review_id, adj_count, noun_count, verb_count, adv_count) of a (review_id, tokens) table."""
    return _looked_up(tokens, _tag_entries(tag_lexicon), "_tag_index").select("review_id", _tags()).select("review_id", *_tag_counts())


def sentiment(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, neg, neu, pos, compound) of a (review_id, tokens) table: each review's lexicon hits are scored together."""
    hits = _looked_up(tokens, _sentiment_entries(lexicon), "_sentiment_index").select("review_id", F.size("tokens").alias("_n"), _hits())
    return _scored(hits, ["review_id"]).select("review_id", *sentiment_columns())


def text_features(reviews: DataFrame, lexicon: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """The nine text features of each review: num, neg, neu, pos, compound and four tag counts, with
    business_id and label = useful.

    The text is read and split once, and each review's tokens are looked up in both lexicons within its row.
    """
    split = reviews.select("review_id", "business_id", F.col("useful").alias("label"),
                                   split_tokens(strip_punctuation(F.col("text"))).alias("_parts"))
    num, tokens = token_columns(F.col("_parts"))
    tok = split.select("review_id", "business_id", "label", num.alias("num"), tokens.alias("tokens"))
    both = _looked_up(_looked_up(tok, _sentiment_entries(lexicon), "_sentiment_index"), _tag_entries(tag_lexicon), "_tag_index")
    found = both.select("review_id", "business_id", "label", "num", F.size("tokens").alias("_n"), _hits(), _tags())
    keep = ["review_id", "business_id", "label", "num"]
    return _scored(found, [*keep, "_tags"]).select(*keep, *sentiment_columns(), *_tag_counts())


# ---------------------------------------------------------------- vocabulary, counts, weights

def counted_terms(terms: DataFrame) -> DataFrame:
    """(review_id, term, count): how often each term occurs in each row of ``terms``. Equal terms are counted side by side in
    the row's sorted list, so no table of all reviews' terms is held or sorted."""
    ordered = terms.select("review_id", F.sort_array("terms").alias("_t"))
    new = F.filter(F.transform("_t", lambda _, i: i), lambda i: (i == 0) | (F.get(F.col("_t"), i) != F.get(F.col("_t"), i - 1)))
    starts = ordered.select("review_id", "_t", new.alias("_i"))
    counts = F.transform("_i", lambda i, k: F.struct(
        F.get(F.col("_t"), i).alias("term"), (F.coalesce(F.get(F.col("_i"), k + 1), F.size("_t")) - i).cast("bigint").alias("count")))
    return starts.select("review_id", F.explode(counts).alias("c")).select("review_id", "c.term", "c.count")


def vocabulary(terms: DataFrame, vocab_size: int = 250, min_df: int = 2) -> DataFrame:
    """(term_index, term, total_count, doc_freq): terms in at least ``min_df`` reviews, most frequent first,
    ties by ascending term."""
    stats = counted_terms(terms).groupBy("term").agg(F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
    kept = stats.where(F.col("doc_freq") >= min_df)
    ranked = top_n(kept, [F.col("total_count").desc(), F.col("term")], vocab_size, "_pos")
    return ranked.select((F.col("_pos") - 1).cast("int").alias("term_index"), "term", "total_count", "doc_freq")


def term_counts(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, term_index, count) for each vocabulary term occurring in a review (bounded vocabulary,
    broadcast)."""
    return counted_terms(terms).join(F.broadcast(vocab.select("term", "term_index")), "term").select("review_id", "term_index", "count")


def tf_idf(counts: DataFrame, vocab: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(review_id, term_index, weight = count * ln((N + 1) / (df + 1))); ``n_docs`` is a one-row (N)."""
    idf = vocab.crossJoin(n_docs).select(
        "term_index", F.log((F.col("N") + 1) / (F.col("doc_freq") + 1)).alias("idf"))
    return counts.join(F.broadcast(idf), "term_index").select(
        "review_id", "term_index", (F.col("count") * F.col("idf")).alias("weight"))


class TermVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Estimator that fits ``vocabulary`` on a DataFrame of term arrays and yields a CountVectorizerModel.

    Unlike CountVectorizer, ties in frequency are broken by ascending term, so the vocabulary is reproducible.
    Only the ``vocabSize`` chosen terms reach the driver.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "number of terms kept", TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "least number of documents a term occurs in", TypeConverters.toInt)

    def __init__(self, inputCol: str = "terms", outputCol: str = "counts", vocabSize: int = 250, minDF: int = 2):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, vocabSize=vocabSize, minDF=minDF)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        terms = dataset.select(F.monotonically_increasing_id().alias("review_id"),
                               F.col(self.getInputCol()).alias("terms"))
        vocab = vocabulary(terms, self.getOrDefault(self.vocabSize), self.getOrDefault(self.minDF))
        words = [r.term for r in vocab.orderBy("term_index").collect()]
        if not words:
            raise ValueError("no term occurs in enough documents to form a vocabulary")
        return CountVectorizerModel.from_vocabulary(words, inputCol=self.getInputCol(),
                                                    outputCol=self.getOutputCol())
