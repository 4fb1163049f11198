"""contextlens: find what surrounds a chosen symbol or word in large archives of short texts.

The package reads post archives (JSON lines or Parquet), drops deletion notices,
splits texts into words and single symbols, and answers questions such as
"which symbols stand right before or after this one, how often, and in which
languages". Every operator is a DataFrame transformation built from Spark SQL
built-in functions, so Catalyst can prune columns, push filters into the scan
and plan partial aggregation; nothing is pulled through the Spark driver.

Sub-packages:
    sources    readers and writers: post tables, raw archive lines, the lexicon, CSV/JSON sinks
    functions  column expressions: the tokenizer, code points, created_at parsing, text normalisation
    operators  DataFrame -> DataFrame building blocks: context windows, neighbour and symbol counts,
               deduplication and deletions, graph ranks, sketches, a language classifier
    plans      whole jobs: the context search, the archive batch job, incremental counts, upserts
    streaming  Structured Streaming versions of the running counts and post-table maintenance
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
