"""Expressions shared by the operators.

Formulas are Spark SQL strings over the standard columns of :mod:`evenhand.operators.cases`, so they
read like their definitions and can be nested freely.
"""
