"""Price models and evaluation utilities.

A *learner* implements ``fit(sales)`` and returns a *model*, whose ``transform(sales)`` adds a ``prediction`` column.
Spark ML pipelines have the same interface, so they can be used in place of the learners defined here.
"""
