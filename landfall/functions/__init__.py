"""Column functions: JSON typing over Variant, the date rule, the placeholder name rule."""
