"""Operators for preparing language-model training data from document tables.

Each module holds one operator and a ``*_job(spark, tables_dir)`` function that
applies it to a whole table:

* ``mixing``       - mix sources to target weights by Pareto order sampling.
* ``neighbours``   - approximate nearest neighbours over stable projections.
* ``warc``         - write web pages as WARC archives and read them back.
* ``topk``         - exact top-k inner products by a three-phase threshold.
* ``chat``         - format conversations and mark the text that carries loss.
* ``token_counts`` - token counts under a unigram model, over a shared trie.
* ``toxicity``     - toxicity scores from a recurrent network.
* ``simhash``      - near-duplicate groups of SimHash fingerprints.
* ``bpe``          - byte-level BPE encoding and decoding.
* ``language_model`` - text probabilities from word counts and self-attention.
* ``alignment``    - tokens of two tokenizers aligned over the same bytes.
* ``collocations`` - phrases of words that occur together, from suffix trees.
* ``language_id``  - language identification by error-correcting codes.

Nothing else in the library imports this package.
"""
