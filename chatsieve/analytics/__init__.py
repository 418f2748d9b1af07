"""Reports for moderators and operators, implemented as DataFrame transformations."""
