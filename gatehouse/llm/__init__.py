"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and a ``run_*`` job that applies it to the
tables of a folder: ``search``, ``token_counts``, ``toxicity``, ``quality``,
``decontamination``, ``personal_data``, ``near_duplicates``, ``boilerplate``,
``training_order`` and ``mixing``. ``words`` cuts texts into hashed words.
"""
