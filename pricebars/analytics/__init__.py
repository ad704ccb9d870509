"""Reports and analytics on price bars.

Each function takes raw bars, which may contain duplicates, revisions and invalid values, and
returns a DataFrame. Most first reduce the input to daily bars (see ``pricebars.operators.daily``).
"""
