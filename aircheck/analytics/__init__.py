"""Reports and models, implemented as DataFrame transformations."""
