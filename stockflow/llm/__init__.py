"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or pages, or
embeddings) plus a job that applies it to a whole data folder:

``near_duplicates``  near-duplicate documents from SetSketch registers
``packing``          conflict-aware best-fit packing into fixed-size contexts
``token_store``      token ids in grammar-compressed shard files
``archives``         legacy web archives rewritten as WARC with revisit records
``repeated_spans``   long passages repeated across documents
``language_model``   hierarchical Pitman-Yor language model scores
``contamination``    benchmark passages found through FM-indexes
``toxicity``         learned weighted lexicon with exception phrases
``repeated_lines``   lines repeated within a small edit distance
``vector_duplicates`` near-duplicate embeddings by iterative quantisation
``token_counts``     token counts by heap-ordered merging
``ranked_search``    best-matching documents for queries through max-sketches
``collocations``     phrases whose words belong together
"""
