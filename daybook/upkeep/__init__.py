"""Warehouse load and maintenance jobs. Each can be interrupted at any point and safely rerun."""
