"""Domain models (taxi, football, shop) and whole-flow builds."""
