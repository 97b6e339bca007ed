"""The trip warehouse: cleaning, dimensions, fact, validation, loads and reports."""
