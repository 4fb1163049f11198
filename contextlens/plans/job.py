"""The batch search job over an archive folder of JSON-lines files.

Steps: resolve the symbol name against the lexicon (an unknown name fails
before anything is read or written); read every file of the archive folder
and parse its lines with the fixed post schema; drop deletion notices; count
everything in one pass; write the neighbour, language and all-symbol tables as headed
CSV folders; return the one-row summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contextlens.plans.search import context_search
from contextlens.sources.archive import read_archive_posts
from contextlens.sources.lexicon import resolve_symbol, symbol_set
from contextlens.sources.posts import live_posts
from contextlens.sources.sinks import write_results


def run_archive_job(
    spark: SparkSession,
    archive_dir: str,
    lexicon: DataFrame,
    name: str,
    output_dir: str,
    window: int = 1,
    top: int = 15,
) -> DataFrame:
    """Search the symbol called ``name`` over ``archive_dir`` and write the result tables."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    target = resolve_symbol(lexicon, name)
    posts = live_posts(read_archive_posts(spark, archive_dir)).select("text", "lang")
    result = context_search(posts, symbol_set(lexicon), target, window, top)
    write_results(result.neighbours(), result.languages, result.all_top, output_dir)
    return result.summary
