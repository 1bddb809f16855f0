"""Preparing text for training language models, and searching its embeddings.

``near_duplicates``  near-copies by bottom-k sketches, confirmed on full shingle sets
``quality``          document quality by a kernel ridge score
``toxicity``         toxic documents by boosted trees over dense text measures
``page_text``        main text of web pages by a linear-chain model over their blocks
``bpe``              exact byte-pair encoding and decoding
``mixing``           drawing sources to target weights into output shards
``conversations``    logged chats without the snapshots that longer ones contain
``repeats``          removing passages that occur more than once
``spelling``         spelling variants of words by pairs of trie nodes
``conversation_tree``  openings shared by conversations, with totals of subtrees
``licenses``         licences of files, inherited down their folders
``rotated_codes``    nearest vectors by one-bit codes and exact reranking
``bit_slices``       exact top scores over quantised vectors by bitmap arithmetic
``queries``          each of these over the tables of one folder
"""

import sys

from pyspark import cloudpickle

# Functions for executors travel by value, so the cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
