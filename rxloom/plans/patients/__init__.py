"""Patient journeys: referrals, milestones and time on therapy, from the pharmacies' status log."""
