"""Tiffin: a layered food-delivery warehouse on Apache Spark."""
