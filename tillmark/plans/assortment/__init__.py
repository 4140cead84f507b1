"""Assortment, pricing and inventory jobs."""
