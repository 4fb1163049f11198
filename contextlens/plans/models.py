"""Models learned from the archive itself: language identification and symbol prediction.

Both are Spark ML pipelines trained and applied as DataFrame transformations:
features are hashed n-grams (no vocabulary is gathered on the Spark driver,
so the feature space does not grow with the data) and the classifier is
multinomial naive Bayes, which trains in one aggregation pass over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.functions.tokens import WHITESPACE_CLASS, tokenize
from contextlens.operators.dedup import latest_by_id
from contextlens.plans.tables import load_live_posts, load_symbols
from contextlens.session import stored

NUM_FEATURES = 1 << 18
# The symbol model has one row of weights per lexicon symbol, so it hashes words into fewer buckets.
SYMBOL_FEATURES = 1 << 12
HELD_OUT_MODULUS = 10


def language_text(text) -> F.Column:
    """Text reduced to what tells languages apart: links, mentions and hashtags removed, lower case."""
    cleaned = F.regexp_replace(text, r"https?://[^" + WHITESPACE_CLASS + r"]*|[@#][\p{L}\p{N}_]+", " ")
    return F.lower(F.coalesce(cleaned, F.lit("")))


def _char_features(df: DataFrame) -> DataFrame:
    """Character 1- to 3-grams of the cleaned text (space-padded words) as arrays."""
    padded = F.concat(F.lit(" "), F.regexp_replace(language_text(F.col("text")), "[" + WHITESPACE_CLASS + "]+", " "), F.lit(" "))
    return df.withColumn("_chars", F.split(padded, ""))


def language_pipeline() -> Pipeline:
    """Character trigrams -> hashed counts -> IDF -> naive Bayes over indexed language codes."""
    return Pipeline(
        stages=[
            NGram(n=3, inputCol="_chars", outputCol="_tri"),
            HashingTF(inputCol="_tri", outputCol="_tf3", numFeatures=NUM_FEATURES),
            IDF(inputCol="_tf3", outputCol="features", minDocFreq=2),
            NaiveBayes(smoothing=0.1, modelType="multinomial"),
        ]
    )


def train_language_model(posts: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the language pipeline on posts with a known ``lang``; returns the model and its label codes."""
    labelled = posts.where(F.col("lang").isNotNull())
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled)
    train = _char_features(indexer.transform(labelled))
    return language_pipeline().fit(train), list(indexer.labelsArray[0])


def predict_language(model: tuple[PipelineModel, list[str]], posts: DataFrame, output: str = "lang_pred") -> DataFrame:
    """Add ``output``: the predicted language code (never null)."""
    fitted, labels = model
    scored = fitted.transform(_char_features(posts))
    out = IndexToString(inputCol="prediction", outputCol=output, labels=labels).transform(scored)
    return out.drop("_chars", "_tri", "_tf3", "features", "rawPrediction", "probability", "prediction")


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its latest delivery."""
    return latest_by_id(posts.withColumn("user_id", F.col("user.id")))


def _stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, text, lang`` of the current posts, stored because training goes through them several times."""
    return stored(current_posts(load_live_posts(spark, data_dir)).select("id", "text", "lang"), "current-texts")


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every held-out post (id divisible by 10), trained on the others' labels."""
    posts = _stored_texts(spark, data_dir)
    held_out = F.pmod(F.col("id"), F.lit(HELD_OUT_MODULUS)) == 0
    model = train_language_model(posts.where(~held_out))
    scored = predict_language(model, posts.where(held_out).select("id", "text"))
    return scored.select("id", "lang_pred")


def missing_lang_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose language is null or 'und' get a predicted code; others keep theirs.

    Columns: ``id, lang, lang_filled, predicted`` (one row per post id, latest delivery).
    """
    posts = _stored_texts(spark, data_dir)
    unknown = F.col("lang").isNull() | (F.col("lang") == "und")
    model = train_language_model(posts.where(~unknown))
    scored = predict_language(model, posts.where(unknown).select("id", "text", "lang"))
    filled = scored.select("id", "lang", F.col("lang_pred").alias("lang_filled"), F.lit(True).alias("predicted"))
    kept = posts.where(~unknown).select("id", "lang", F.col("lang").alias("lang_filled"), F.lit(False).alias("predicted"))
    return kept.unionByName(filled)


def emoji_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a post's most used lexicon symbol from its words alone.

    Label: the lexicon symbol with the most code point occurrences in the
    post (ties to the smaller symbol). Features: the post's hashed word tokens
    only. Every post that uses a lexicon symbol gets a prediction; the model is
    trained on the posts whose id is not divisible by 10, and ``held_out`` marks
    the others, so accuracy on held-out posts measures it fairly.
    Columns: ``id, symbol, symbol_pred, held_out``.
    """
    from contextlens.operators.symbols import symbol_occurrences

    posts = _stored_texts(spark, data_dir)
    symbols = load_symbols(spark, data_dir)
    occ = symbol_occurrences(posts.select("id", "text"), symbols, keep=["id"])
    # the greatest count wins; among equal counts the smaller symbol
    label = occ.groupBy("id", "symbol").agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(
        F.min_by("symbol", F.struct(F.negative("n"), F.col("symbol"))).alias("symbol")
    )
    words = F.filter(tokenize("text"), lambda t: t.rlike(r"^['#@]?[\p{L}\p{N}_]"))
    data = stored(posts.join(label, "id").select("id", "symbol", F.transform(words, lambda w: F.lower(w)).alias("_words")), "labelled-words")
    held_out = F.pmod(F.col("id"), F.lit(HELD_OUT_MODULUS)) == 0
    train = data.where(~held_out)
    indexer = StringIndexer(inputCol="symbol", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=SYMBOL_FEATURES),
            NaiveBayes(featuresCol="_tf1", smoothing=0.5, modelType="multinomial"),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    scored = model.transform(data.withColumn("held_out", held_out))
    out = IndexToString(inputCol="prediction", outputCol="symbol_pred", labels=list(indexer.labelsArray[0])).transform(scored)
    return out.select("id", "symbol", "symbol_pred", "held_out")
