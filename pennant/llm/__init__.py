"""Preparing text corpora for language-model training: scoring, filtering, matching, packing.

Each module holds one operator with its own general interface and, at the end,
the job that applies it to a corpus folder: a function ``(spark, data_dir) ->
DataFrame``.  A corpus folder holds the Parquet tables ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text).
"""
