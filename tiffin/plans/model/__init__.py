"""The dimensional model: seven dimensions and two facts, linked by surrogate keys."""
