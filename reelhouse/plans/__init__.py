"""Layer transforms and analytics, composed from the generic operators."""
