"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: :mod:`language`,
:mod:`quality`, :mod:`simhash`, :mod:`surrogates`, :mod:`packing`, :mod:`byte_bpe`,
:mod:`sharding`, :mod:`warc`, :mod:`toxicity`, :mod:`sketches`, :mod:`term_audit`,
:mod:`fill_in_middle` and :mod:`repeats`. :mod:`queries` applies them to the tables of a
folder with production settings.
"""
