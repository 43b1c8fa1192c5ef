"""Jobs that prepare a text corpus for training language models.

- ``near_duplicates``: near-copies of documents by MinHash, and their groups.
- ``embedding_links``: near-copies of embedding vectors by int8 tile products.
- ``packing``: documents cut and packed into fixed-length token sequences.
- ``quality``: a boosted-tree quality score from document statistics.
- ``fingerprints``: winnowed fingerprints and their likeness.
- ``repeats``: removal of word passages that stand earlier in the corpus.
- ``language``: language identification by cross-parsing.
- ``token_rollups``: token totals kept current from signed changes.
- ``mixing``: a weighted sample of sources that meets target sizes.
- ``private_data``: personal data found by rules and by learned contexts.
- ``search``: the documents that rank highest for a text, by branch and bound.
- ``prefix_trie``: conversations that begin alike, with totals of every subtree.
- ``byte_pairs``: byte-pair encoding by dynamic programming, and decoding.

``jobs`` holds one runner per job, each ``(spark, tables_dir) -> DataFrame``. Tables that a job
needs more than once are written to the folder named by ``spark.checkpoint.dir``.
"""
