"""Operators that turn a raw text corpus into language-model training data.

Every operator reads whole tables, keeps its state in Spark shuffles or in
the cluster's shared folder, and gives null or empty input a stated result.
Nothing outside this subpackage depends on it.
"""
