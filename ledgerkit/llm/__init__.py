"""Operations that prepare text and embeddings for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables ``documents``, ``embeddings`` and ``labels`` of a folder. Nothing
else in the library imports this subpackage.
"""
