"""Intake, adjudication and analysis of health-insurance claims on Apache Spark."""
