-- uses: latest_scores
SELECT customer_unique_id, churn_probability,
       CASE WHEN churn_probability > 0.7 THEN 'High' WHEN churn_probability > 0.4 THEN 'Medium' ELSE 'Low' END
           AS risk_level,
       if(churn_probability > 0.5, 'Will Churn', 'Will Stay') AS status,
       if(churn_probability > 0.5,
          ['Send personalized retention offers', 'Provide exclusive discounts', 'Improve customer engagement',
           'Reach out with customer support'],
          ['Continue current engagement strategy', 'Encourage product reviews', 'Offer loyalty rewards',
           'Cross-sell relevant products']) AS actions
FROM latest_scores
