"""Composed jobs: research tables, evaluation, store maintenance and chart views."""
