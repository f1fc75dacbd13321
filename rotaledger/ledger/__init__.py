"""The fund's accounting rules, implemented as lazy transformations that jobs compose."""
