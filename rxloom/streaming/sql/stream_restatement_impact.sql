-- uses: restatement_impact
FROM restatement_impact
