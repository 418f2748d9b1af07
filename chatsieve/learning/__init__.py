"""Machine learning models that help moderators find abuse the rules miss."""
