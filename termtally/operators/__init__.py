"""DataFrame transformations.

All operators use these column conventions:

* documents: ``doc_id`` (unique), ``label`` (null if unknown), ``tokens`` (an array, no nulls)
* term counts: ``label``, ``term``, ``n``
* class statistics: ``label``, ``n_docs``, ``n_tokens``, ``n_terms``
* scored documents: ``doc_id``, ``n_tokens``, and the parallel arrays ``labels`` and ``scores``
* predictions: ``doc_id``, ``actual``, ``predicted``, ``score``

A ``by`` argument lists extra grouping keys, so one job can process many independent models.
"""
