"""Business rules and reports, implemented as DataFrame transformations."""
