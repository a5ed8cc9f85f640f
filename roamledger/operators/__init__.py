"""Business rules and reusable operators, implemented as DataFrame transformations."""
